SELECT regexp_extract(path, '.*id=([^/]*)', 1) AS id, count(DISTINCT path) AS n_paths
FROM series_files WHERE path LIKE '%id=%' GROUP BY 1
