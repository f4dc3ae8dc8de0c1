SELECT id,
       CASE WHEN avg(m) FILTER (WHERE NOT wk) <> 0
            THEN avg(m) FILTER (WHERE wk) / avg(m) FILTER (WHERE NOT wk) END AS weekend_activity_ratio,
       avg(m) FILTER (WHERE wk AND night) - avg(m) FILTER (WHERE NOT wk AND night) AS weekend_sleep_difference
FROM (SELECT *, weekday IN (6, 7) AS wk FROM worn) w GROUP BY id
