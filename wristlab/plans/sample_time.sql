SELECT id, step, ts, CAST(ts AS DATE) AS day, CAST(date_trunc('month', ts) AS DATE) AS month,
       CAST(floor(time_of_day / 3.6e12) AS INTEGER) AS hour
FROM (SELECT DISTINCT id, step, time_of_day,
             make_timestamp(CAST(relative_day AS BIGINT) * 86400000000 + time_of_day // 1000) AS ts
      FROM wrist_samples) d
