SELECT id,
       CAST(count(*) FILTER (WHERE non_wear = 0) AS DOUBLE) / count(*) AS wear_time_ratio,
       count(DISTINCT non_wear) AS wear_consistency
FROM (SELECT DISTINCT * FROM typed_samples) d GROUP BY id
