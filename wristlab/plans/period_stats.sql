SELECT id,
  avg(m) FILTER (WHERE period = 'morning') AS morning_activity_mean,
  stddev_samp(m) FILTER (WHERE period = 'morning') AS morning_activity_std,
  avg(enmo) FILTER (WHERE period = 'morning') AS morning_enmo_mean,
  stddev_samp(enmo) FILTER (WHERE period = 'morning') AS morning_enmo_std,
  avg(m) FILTER (WHERE period = 'afternoon') AS afternoon_activity_mean,
  stddev_samp(m) FILTER (WHERE period = 'afternoon') AS afternoon_activity_std,
  avg(enmo) FILTER (WHERE period = 'afternoon') AS afternoon_enmo_mean,
  stddev_samp(enmo) FILTER (WHERE period = 'afternoon') AS afternoon_enmo_std,
  avg(m) FILTER (WHERE period = 'evening') AS evening_activity_mean,
  stddev_samp(m) FILTER (WHERE period = 'evening') AS evening_activity_std,
  avg(enmo) FILTER (WHERE period = 'evening') AS evening_enmo_mean,
  stddev_samp(enmo) FILTER (WHERE period = 'evening') AS evening_enmo_std,
  avg(m) FILTER (WHERE period = 'night') AS night_activity_mean,
  stddev_samp(m) FILTER (WHERE period = 'night') AS night_activity_std,
  avg(enmo) FILTER (WHERE period = 'night') AS night_enmo_mean,
  stddev_samp(enmo) FILTER (WHERE period = 'night') AS night_enmo_std
FROM worn GROUP BY id
