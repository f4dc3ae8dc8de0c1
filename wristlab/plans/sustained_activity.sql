SELECT id, CAST(count(*) FILTER (WHERE roll_mean > threshold) AS DOUBLE) / count(*) AS sustained_activity_periods
FROM worn_sequence JOIN subject_threshold USING (id) GROUP BY id
