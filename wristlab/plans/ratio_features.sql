SELECT id, split,
       CASE WHEN bia_bmi <> 0 THEN bia_fat / bia_bmi END AS bfp_bmi,
       CASE WHEN bia_fat <> 0 THEN bia_ffmi / bia_fat END AS ffmi_bfp,
       CASE WHEN bia_fat <> 0 THEN bia_fmi / bia_fat END AS fmi_bfp,
       CASE WHEN bia_fmi <> 0 THEN bia_smm / bia_fmi END AS muscle_to_fat,
       CASE WHEN weight <> 0 THEN bia_tbw / weight END AS hydration_status
FROM (SELECT id, 'train' AS split, bia_fat, bia_bmi, bia_ffmi, bia_fmi, bia_smm, bia_tbw, weight FROM participants
      UNION ALL
      SELECT id, 'test', bia_fat, bia_bmi, bia_ffmi, bia_fmi, bia_smm, bia_tbw, weight FROM participants_test) p
