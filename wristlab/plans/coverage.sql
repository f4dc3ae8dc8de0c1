SELECT id, count(DISTINCT relative_day) AS days_monitored,
       count(*) FILTER (WHERE m > 0.5 * threshold) * 5 / 3600.0 AS total_active_hours
FROM worn JOIN subject_threshold USING (id) GROUP BY id
