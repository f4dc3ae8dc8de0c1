SELECT DISTINCT * FROM typed_samples
WHERE non_wear IN (0, 1) AND weekday BETWEEN 1 AND 7 AND quarter BETWEEN 1 AND 4
  AND time_of_day >= 0 AND time_of_day < 86400000000000 AND anglez BETWEEN -90 AND 90
  AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND isfinite(x) AND isfinite(y) AND isfinite(z)
