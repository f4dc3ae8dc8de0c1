WITH v AS (SELECT sex, CAST(pciat_total AS DOUBLE) AS v FROM participants
           WHERE pciat_total IS NOT NULL AND sex IS NOT NULL),
s AS (SELECT sex, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM v GROUP BY sex
      HAVING count(*) >= 2 AND stddev_samp(v) > 0),
h AS (SELECT *, s * pow(n, -0.2) AS h FROM s),
g AS (SELECT sex, n, h, k AS point, (lo - 3 * h) + k * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x
      FROM h, range(200) t(k))
SELECT g.sex, CAST(point AS INTEGER) AS point, x,
       sum(exp(-pow(x - v.v, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (sex) GROUP BY g.sex, point, x, n, h
