WITH c AS (SELECT "column", value, count(*) AS c FROM labelled_categories WHERE value IS NOT NULL GROUP BY 1, 2),
m AS (SELECT "column", value AS mode FROM
      (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY c DESC, value) AS rn FROM c) r WHERE rn = 1)
SELECT id, "column", CAST(coalesce(value, mode) AS INTEGER) AS value
FROM test_categories LEFT JOIN m USING ("column")
