-- Wrist samples with NaN read as NULL (tested on the text form, which catches every NaN pattern)
-- and float channels widened to double.
SELECT id, step,
       CAST(CASE WHEN lower(CAST(x AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE x END AS DOUBLE) AS x,
       CAST(CASE WHEN lower(CAST(y AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE y END AS DOUBLE) AS y,
       CAST(CASE WHEN lower(CAST(z AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE z END AS DOUBLE) AS z,
       CAST(CASE WHEN lower(CAST(enmo AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE enmo END AS DOUBLE) AS enmo,
       CAST(CASE WHEN lower(CAST(anglez AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE anglez END AS DOUBLE) AS anglez,
       non_wear,
       CAST(CASE WHEN lower(CAST(light AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE light END AS DOUBLE) AS light,
       CAST(CASE WHEN lower(CAST(battery AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE battery END AS DOUBLE) AS battery,
       time_of_day, weekday, quarter, relative_day
FROM wrist_samples
