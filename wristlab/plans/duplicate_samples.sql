SELECT id, sum(c) AS n_rows, count(*) AS n_distinct, sum(c) - count(*) AS n_repeats
FROM (SELECT *, count(*) AS c FROM wrist_samples GROUP BY ALL) d GROUP BY id
