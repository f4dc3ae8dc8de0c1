SELECT a."column" AS a, b."column" AS b,
       CASE WHEN regr_sxx(b.value, a.value) > 0 AND regr_syy(b.value, a.value) > 0
            THEN regr_sxy(b.value, a.value) / sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value)) END AS r,
       regr_count(b.value, a.value) AS n
FROM participant_numbers a JOIN participant_numbers b ON a.id = b.id AND a."column" < b."column"
GROUP BY 1, 2
