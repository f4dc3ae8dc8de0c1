-- Nearest-neighbour fill of the double participant columns, by brute force over every pair.
-- Donors are labelled rows; distance is Euclidean over the columns both rows have, scaled by
-- (26 columns / shared columns); each gap takes the mean of the five nearest donors holding its
-- column (ties to the earlier donor row), or the donor mean when no donor shares a column.
WITH numbered AS (
    SELECT row_number() OVER () AS r, * FROM participants
), cells AS (
    SELECT r, id, donor, "column", CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM (SELECT r, id, sii IS NOT NULL AS donor, cgas_score, bmi, height, weight, waist, diastolic_bp, heart_rate, systolic_bp, endurance_time_sec, fgc_cu, fgc_gsd, fgc_gsnd, fgc_pu, fgc_srl, fgc_srr, fgc_tl, bia_bmi, bia_fat, bia_ffmi, bia_fmi, bia_lst, bia_smm, bia_tbw, paq_total, sds_total_raw, sds_total_t FROM numbered) l
    UNPIVOT INCLUDE NULLS (value FOR "column" IN (cgas_score, bmi, height, weight, waist, diastolic_bp, heart_rate, systolic_bp, endurance_time_sec, fgc_cu, fgc_gsd, fgc_gsnd, fgc_pu, fgc_srl, fgc_srr, fgc_tl, bia_bmi, bia_fat, bia_ffmi, bia_fmi, bia_lst, bia_smm, bia_tbw, paq_total, sds_total_raw, sds_total_t))
), present AS (
    SELECT r, "column", value FROM cells WHERE value IS NOT NULL
), donors AS (
    SELECT r AS d, "column", value FROM cells WHERE donor AND value IS NOT NULL
), distances AS (
    SELECT q.r, p.d, sqrt(sum((q.value - p.value) * (q.value - p.value)) * 26.0 / count(*)) AS dist
    FROM present q JOIN donors p ON q."column" = p."column"
    GROUP BY q.r, p.d
), ranked AS (
    SELECT g.r, g."column", p.value,
           row_number() OVER (PARTITION BY g.r, g."column" ORDER BY x.dist, p.d) AS k
    FROM cells g
    JOIN donors p ON p."column" = g."column"
    JOIN distances x ON x.r = g.r AND x.d = p.d
    WHERE g.value IS NULL
), nearest AS (
    SELECT r, "column", avg(value) AS value FROM ranked WHERE k <= 5 GROUP BY r, "column"
), means AS (
    SELECT "column", avg(value) AS mean FROM donors GROUP BY "column"
)
SELECT c.id, c."column", coalesce(c.value, n.value, m.mean) AS value
FROM cells c LEFT JOIN nearest n ON n.r = c.r AND n."column" = c."column"
LEFT JOIN means m ON m."column" = c."column"
