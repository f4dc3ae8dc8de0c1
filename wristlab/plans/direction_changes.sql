SELECT id, CAST(count(*) FILTER (WHERE abs(delta) > 30) AS DOUBLE) / count(*) AS direction_changes
FROM worn_sequence GROUP BY id
