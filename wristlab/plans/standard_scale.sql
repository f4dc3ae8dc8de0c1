SELECT id, "column", (value - mean) / CASE WHEN std = 0 THEN 1 ELSE std END AS value
FROM all_doubles JOIN (SELECT "column", avg(value) AS mean, stddev_pop(value) AS std FROM labelled_doubles GROUP BY 1) m
USING ("column")
