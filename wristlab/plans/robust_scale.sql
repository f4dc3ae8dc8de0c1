SELECT id, "column", (value - median) / CASE WHEN q75 - q25 = 0 THEN 1 ELSE q75 - q25 END AS value
FROM all_doubles JOIN (SELECT "column", quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
                              quantile_cont(value, 0.75) AS q75 FROM labelled_doubles GROUP BY 1) m
USING ("column")
