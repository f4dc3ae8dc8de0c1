SELECT id, "column", CASE WHEN value = 0 THEN mean ELSE value END AS value
FROM labelled_doubles JOIN (SELECT "column", avg(value) AS mean FROM labelled_doubles GROUP BY 1) m USING ("column")
