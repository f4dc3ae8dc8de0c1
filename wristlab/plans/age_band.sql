SELECT id, split, age,
       CASE WHEN age > 4 AND age <= 11 THEN 0 WHEN age > 11 AND age <= 17 THEN 1 WHEN age > 17 AND age <= 25 THEN 2 END AS age_band
FROM (SELECT id, 'train' AS split, age FROM participants UNION ALL SELECT id, 'test', age FROM participants_test) p
