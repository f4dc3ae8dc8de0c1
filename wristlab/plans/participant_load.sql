SELECT id, split,
       nullif(upper(substr(trim(enroll_season), 1, 1)) || lower(substr(trim(enroll_season), 2)), '') AS enroll_season,
       nullif(upper(substr(trim(cgas_season), 1, 1)) || lower(substr(trim(cgas_season), 2)), '') AS cgas_season,
       nullif(upper(substr(trim(physical_season), 1, 1)) || lower(substr(trim(physical_season), 2)), '') AS physical_season,
       nullif(upper(substr(trim(fgc_season), 1, 1)) || lower(substr(trim(fgc_season), 2)), '') AS fgc_season,
       nullif(upper(substr(trim(bia_season), 1, 1)) || lower(substr(trim(bia_season), 2)), '') AS bia_season,
       nullif(upper(substr(trim(pciat_season), 1, 1)) || lower(substr(trim(pciat_season), 2)), '') AS pciat_season,
       nullif(upper(substr(trim(sds_season), 1, 1)) || lower(substr(trim(sds_season), 2)), '') AS sds_season,
       nullif(upper(substr(trim(preint_season), 1, 1)) || lower(substr(trim(preint_season), 2)), '') AS preint_season
FROM (SELECT id, 'train' AS split, enroll_season, cgas_season, physical_season, fgc_season, bia_season, pciat_season,
             sds_season, preint_season FROM participants
      UNION ALL
      SELECT id, 'test', enroll_season, cgas_season, physical_season, fgc_season, bia_season, NULL,
             sds_season, preint_season FROM participants_test) p
