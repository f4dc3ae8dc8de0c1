WITH b AS (SELECT min(pciat_total) AS lo, max(pciat_total) AS hi FROM participants WHERE pciat_total IS NOT NULL)
SELECT sex, CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor(25 * (pciat_total - lo) / (hi - lo)) + 1, 25) END AS INTEGER) AS bin,
       count(*) AS n
FROM participants, b WHERE pciat_total IS NOT NULL GROUP BY 1, 2
