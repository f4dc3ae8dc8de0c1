SELECT id,
       CAST(count(*) FILTER (WHERE light > q75) AS DOUBLE) / count(*) AS screen_time_proxy,
       CAST(count(*) FILTER (WHERE light < q25) AS DOUBLE) / count(*) AS dark_environment_ratio,
       CASE WHEN avg(light) = 0 THEN 0.0 ELSE stddev_samp(light) / avg(light) END AS light_variation
FROM worn JOIN (SELECT id, quantile_cont(light, 0.25) AS q25, quantile_cont(light, 0.75) AS q75
                FROM worn GROUP BY id) q USING (id)
GROUP BY id
