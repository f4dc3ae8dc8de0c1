SELECT a."column" AS "column",
       CASE WHEN regr_sxx(b.value, a.value) > 0 AND regr_syy(b.value, a.value) > 0
            THEN regr_sxy(b.value, a.value) / sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value)) END AS r
FROM participant_numbers a JOIN participant_numbers b ON a.id = b.id AND b."column" = 'sii'
WHERE a."column" <> 'sii' AND a."column" NOT LIKE 'pciat%'
GROUP BY 1
