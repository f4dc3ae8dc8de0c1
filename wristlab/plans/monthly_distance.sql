SELECT id, CAST(date_trunc('month', DATE '1970-01-01' + relative_day) AS DATE) AS month, sum(5 * m) AS distance
FROM worn GROUP BY 1, 2
