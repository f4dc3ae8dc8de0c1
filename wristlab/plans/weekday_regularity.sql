SELECT id, stddev_samp(u) AS activity_regularity
FROM (SELECT id, weekday, avg(m) AS u FROM worn GROUP BY id, weekday) d GROUP BY id
