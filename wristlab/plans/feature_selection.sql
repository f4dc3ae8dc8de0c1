SELECT CASE WHEN field = 'age' THEN 'age_band' ELSE field END AS feature,
       CASE WHEN field = 'age' THEN 'categorical' ELSE role END AS role
FROM column_roles
WHERE field NOT IN (SELECT "column" FROM missing_profile WHERE sparse)
  AND NOT (role = 'numeric' AND field IN (SELECT "column" FROM target_correlation
                                          WHERE r IS NOT NULL AND r > -0.05 AND r < 0.05))
UNION ALL
SELECT * FROM (VALUES ('bfp_bmi', 'numeric'), ('ffmi_bfp', 'numeric'), ('fmi_bfp', 'numeric'),
                      ('muscle_to_fat', 'numeric'), ('hydration_status', 'numeric')) r(feature, role)
