-- Double participant columns in long form (id, column, value), NULLs kept.
SELECT id, "column", value
FROM (SELECT id, cgas_score, bmi, height, weight, waist, diastolic_bp, heart_rate, systolic_bp, endurance_time_sec, fgc_cu, fgc_gsd, fgc_gsnd, fgc_pu, fgc_srl, fgc_srr, fgc_tl, bia_bmi, bia_fat, bia_ffmi, bia_fmi, bia_lst, bia_smm, bia_tbw, paq_total, sds_total_raw, sds_total_t FROM participants) l
UNPIVOT INCLUDE NULLS (value FOR "column" IN (cgas_score, bmi, height, weight, waist, diastolic_bp, heart_rate, systolic_bp, endurance_time_sec, fgc_cu, fgc_gsd, fgc_gsnd, fgc_pu, fgc_srl, fgc_srr, fgc_tl, bia_bmi, bia_fat, bia_ffmi, bia_fmi, bia_lst, bia_smm, bia_tbw, paq_total, sds_total_raw, sds_total_t))
