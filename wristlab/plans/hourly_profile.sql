SELECT id, hour, avg(m) AS mean_magnitude, count(*) AS n_rows FROM worn GROUP BY id, hour
