-- Worn samples with position, anglez change since the previous worn row and trailing 12-row mean of m.
SELECT *,
       row_number() OVER (PARTITION BY id ORDER BY step) - 1 AS pos,
       anglez - lag(anglez) OVER (PARTITION BY id ORDER BY step) AS delta,
       CASE WHEN row_number() OVER (PARTITION BY id ORDER BY step) >= 12
            THEN avg(m) OVER (PARTITION BY id ORDER BY step ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS roll_mean
FROM worn
