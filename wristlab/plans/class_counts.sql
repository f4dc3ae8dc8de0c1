WITH p AS (SELECT *, CASE WHEN age > 4 AND age <= 11 THEN 0 WHEN age > 11 AND age <= 17 THEN 1
                          WHEN age > 17 AND age <= 25 THEN 2 END AS age_band FROM participants)
SELECT 'sii_sex' AS pair, sii AS a, sex AS b, count(*) AS n FROM p WHERE sii IS NOT NULL AND sex IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'hours_age', internet_hours, age_band, count(*) FROM p
WHERE internet_hours IS NOT NULL AND age_band IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'sii_age', sii, age_band, count(*) FROM p WHERE sii IS NOT NULL AND age_band IS NOT NULL GROUP BY 2, 3
