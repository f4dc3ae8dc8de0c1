SELECT sii, pciat_total, count(*) AS n FROM participants
WHERE sii IS NOT NULL AND pciat_total IS NOT NULL GROUP BY 1, 2
