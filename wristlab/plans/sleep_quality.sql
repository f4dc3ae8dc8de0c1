SELECT id,
       avg(m) FILTER (WHERE night) AS sleep_movement_mean,
       stddev_samp(m) FILTER (WHERE night) AS sleep_movement_std,
       count(*) FILTER (WHERE night AND m > threshold) AS sleep_disruption_count,
       avg(light) FILTER (WHERE night) AS light_exposure_during_sleep,
       CASE WHEN avg(light) FILTER (WHERE night) < 50 THEN 1 ELSE 0 END AS good_sleep_cycle,
       count(*) FILTER (WHERE night AND delta > 45) AS sleep_position_changes
FROM worn_sequence JOIN subject_threshold USING (id) GROUP BY id
