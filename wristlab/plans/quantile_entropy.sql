WITH e AS (SELECT id, list_sort(list_distinct(quantile_cont(m, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS u
           FROM worn GROUP BY id),
b AS (SELECT id, len(list_filter(list_slice(u, 2, len(u) - 1), lambda e: e < m)) AS bin FROM worn JOIN e USING (id)),
c AS (SELECT id, bin, count(*) AS c FROM b GROUP BY id, bin),
p AS (SELECT id, CAST(c AS DOUBLE) / sum(c) OVER (PARTITION BY id) AS p FROM c)
SELECT id, 0.0 - sum(p * ln(p)) AS movement_entropy FROM p GROUP BY id
