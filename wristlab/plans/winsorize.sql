WITH s AS (SELECT "column" FROM labelled_doubles GROUP BY 1
           HAVING coalesce((avg(value) > 0 AND stddev_samp(value) / avg(value) >= 1.5)
                           OR (avg(value) = 0 AND stddev_samp(value) > 0), false)),
b AS (SELECT "column", quantile_cont(value, 0.05) AS lo, quantile_cont(value, 0.95) AS hi
      FROM labelled_doubles GROUP BY 1)
SELECT id, "column", CASE WHEN value IS NULL THEN NULL ELSE least(greatest(value, lo), hi) END AS value
FROM labelled_doubles JOIN b USING ("column") JOIN s USING ("column")
