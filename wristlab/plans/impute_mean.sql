SELECT id, "column", coalesce(value, mean) AS value
FROM test_doubles JOIN (SELECT "column", avg(value) AS mean FROM labelled_doubles GROUP BY 1) m USING ("column")
