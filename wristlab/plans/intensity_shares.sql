SELECT id,
       CAST(count(*) FILTER (WHERE m < 0.5 * threshold) AS DOUBLE) / count(*) AS sedentary_time_ratio,
       CAST(count(*) FILTER (WHERE m >= 0.5 * threshold AND m < 1.5 * threshold) AS DOUBLE) / count(*) AS moderate_activity_ratio,
       CAST(count(*) FILTER (WHERE m >= 1.5 * threshold) AS DOUBLE) / count(*) AS vigorous_activity_ratio
FROM worn JOIN subject_threshold USING (id) GROUP BY id
