SELECT id, relative_day, count(*) FILTER (WHERE non_wear = 0) AS worn,
       count(*) FILTER (WHERE non_wear <> 0) AS not_worn
FROM (SELECT DISTINCT * FROM typed_samples) d GROUP BY 1, 2
