SELECT field, CASE WHEN type IN ('float', 'int') THEN 'numeric' ELSE 'categorical' END AS role
FROM (SELECT trim(field) AS field, min(trim(type)) AS type FROM data_dictionary GROUP BY 1) d
WHERE type IN ('float', 'int', 'categorical int')
  AND field IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'participants_test')
