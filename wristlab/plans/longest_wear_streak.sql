WITH d AS (SELECT DISTINCT * FROM typed_samples),
o AS (SELECT id, non_wear, row_number() OVER (PARTITION BY id ORDER BY step) AS rn FROM d),
w AS (SELECT id, rn - row_number() OVER (PARTITION BY id ORDER BY rn) AS g FROM o WHERE non_wear = 0),
r AS (SELECT id, g, count(*) AS len FROM w GROUP BY 1, 2)
SELECT ids.id, coalesce(max(len), 0) AS longest_wear_streak
FROM (SELECT DISTINCT id FROM d) ids LEFT JOIN r USING (id) GROUP BY ids.id
