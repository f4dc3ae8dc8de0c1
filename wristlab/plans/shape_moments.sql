SELECT id, channel,
       CASE WHEN count(v) < 3 THEN NULL WHEN stddev_pop(v) = 0 THEN 0.0 ELSE skewness(v) END AS skewness,
       CASE WHEN count(v) < 4 THEN NULL WHEN stddev_pop(v) = 0 THEN 0.0 ELSE kurtosis(v) END AS kurtosis
FROM worn_channels GROUP BY id, channel
