-- Per-subject activity threshold: mean plus sample standard deviation of m.
SELECT id, avg(m) + stddev_samp(m) AS threshold FROM worn GROUP BY id
