SELECT id, DATE '1970-01-01' + relative_day AS day, sum(5 * m) AS distance FROM worn GROUP BY 1, 2
