-- Distinct worn samples (NaN read as NULL) with magnitude m, hour, night and period.
SELECT *,
       sqrt(x * x + y * y + z * z) AS m,
       CAST(floor(time_of_day / 3.6e12) AS INTEGER) AS hour,
       (floor(time_of_day / 3.6e12) >= 22 OR floor(time_of_day / 3.6e12) < 6) AS night,
       CASE WHEN floor(time_of_day / 3.6e12) >= 6 AND floor(time_of_day / 3.6e12) < 12 THEN 'morning'
            WHEN floor(time_of_day / 3.6e12) >= 12 AND floor(time_of_day / 3.6e12) < 18 THEN 'afternoon'
            WHEN floor(time_of_day / 3.6e12) >= 18 AND floor(time_of_day / 3.6e12) < 22 THEN 'evening'
            ELSE 'night' END AS period
FROM (SELECT DISTINCT * FROM typed_samples WHERE non_wear = 0) d
