-- Integer and double participant columns as doubles, in long form (id, column, value).
SELECT id, "column", value
FROM (SELECT id, COLUMNS(* EXCLUDE (id, enroll_season, cgas_season, physical_season, fgc_season, bia_season,
                                    pciat_season, sds_season, preint_season))::DOUBLE FROM participants) l
UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(* EXCLUDE (id))))
