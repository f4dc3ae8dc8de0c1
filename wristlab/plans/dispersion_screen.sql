SELECT "column", avg(value) AS mean, stddev_samp(value) AS std,
       CASE WHEN avg(value) <> 0 THEN stddev_samp(value) / avg(value) END AS ratio,
       coalesce((avg(value) > 0 AND stddev_samp(value) / avg(value) >= 1.5)
                OR (avg(value) = 0 AND stddev_samp(value) > 0), false) AS flagged
FROM labelled_doubles GROUP BY 1
