-- Categorical participant columns in long form (id, column, value), NULLs kept.
SELECT id, "column", value
FROM (SELECT id, sex, fgc_srl_zone, fgc_srr_zone, bia_frame_num, bia_activity_level_num, internet_hours FROM participants WHERE sii IS NOT NULL) l
UNPIVOT INCLUDE NULLS (value FOR "column" IN (sex, fgc_srl_zone, fgc_srr_zone, bia_frame_num, bia_activity_level_num, internet_hours))
