SELECT id, pciat_total, sii, band, band IS NOT DISTINCT FROM sii AS agrees
FROM (SELECT id, pciat_total, sii,
             CASE WHEN pciat_total BETWEEN 0 AND 30 THEN 0 WHEN pciat_total BETWEEN 31 AND 49 THEN 1
                  WHEN pciat_total BETWEEN 50 AND 79 THEN 2 WHEN pciat_total BETWEEN 80 AND 100 THEN 3 END AS band
      FROM participants) p
