SELECT id, channel, CASE WHEN count(v) >= 2 THEN regr_slope(v, pos) END AS trend
FROM worn_channels GROUP BY id, channel
