SELECT id, CAST(count(*) FILTER (WHERE m > q95) AS DOUBLE) / count(DISTINCT relative_day) AS activity_peaks_per_day
FROM worn JOIN (SELECT id, quantile_cont(m, 0.95) AS q95 FROM worn GROUP BY id) q USING (id)
GROUP BY id
