WITH p AS (SELECT id, hour, avg(m) AS v FROM worn GROUP BY id, hour),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY v DESC, hour) AS rd,
              row_number() OVER (PARTITION BY id ORDER BY v, hour) AS ra FROM p)
SELECT id,
       CASE WHEN avg(v) <> 0 THEN stddev_samp(v) / avg(v) END AS circadian_regularity,
       max(hour) FILTER (WHERE rd = 1) AS peak_activity_hour,
       max(hour) FILTER (WHERE ra = 1) AS low_activity_hour,
       max(v) - min(v) AS activity_range
FROM r GROUP BY id
