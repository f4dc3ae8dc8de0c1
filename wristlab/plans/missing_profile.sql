SELECT "column", 100.0 * count(*) FILTER (WHERE v IS NULL) / count(*) AS pct_missing,
       100.0 * count(*) FILTER (WHERE v IS NULL) / count(*) >= 60 AS sparse
FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM participants WHERE sii IS NOT NULL) l
UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(* EXCLUDE (id))))
GROUP BY 1
