SELECT id,
       CASE WHEN count(battery) >= 2 THEN 0.0 - regr_slope(battery, pos) END AS battery_drain_rate,
       stddev_samp(battery) AS battery_variability,
       CAST(count(*) FILTER (WHERE battery < q10) AS DOUBLE) / count(*) AS low_battery_time
FROM worn_sequence JOIN (SELECT id, quantile_cont(battery, 0.1) AS q10 FROM worn GROUP BY id) q USING (id)
GROUP BY id
