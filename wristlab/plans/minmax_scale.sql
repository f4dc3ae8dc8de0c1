SELECT id, "column", (value - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END AS value
FROM test_doubles JOIN (SELECT "column", min(value) AS lo, max(value) AS hi FROM labelled_doubles GROUP BY 1) m
USING ("column")
