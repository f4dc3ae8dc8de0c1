SELECT path, file_id, id, split, uploaded_at, size_bytes, checksum, n_uploads
FROM (SELECT *, count(*) OVER (PARTITION BY path) AS n_uploads,
             row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC NULLS LAST, file_id DESC) AS rn
      FROM series_files) s
WHERE rn = 1
