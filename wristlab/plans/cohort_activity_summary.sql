SELECT CASE WHEN age > 4 AND age <= 11 THEN 0 WHEN age > 11 AND age <= 17 THEN 1
            WHEN age > 17 AND age <= 25 THEN 2 END AS age_band,
       sii, count(*) AS n_subjects, avg(mean_m) AS mean_magnitude, avg(days) AS mean_days
FROM (SELECT id, avg(m) AS mean_m, count(DISTINCT relative_day) AS days FROM worn GROUP BY id) s
JOIN participants USING (id)
GROUP BY 1, 2
