-- uses: range_sample
SELECT count(*) AS n,
    if(count(DISTINCT model_year) > 1, covar_pop(range_km_wltp, model_year) / var_pop(model_year), NULL) AS km_per_year,
    avg(range_km_wltp) + km_per_year * (2020 - avg(model_year)) AS range_2020_km,
    range_2020_km + 30 * km_per_year AS range_2050_km,
    if(km_per_year IS NOT NULL AND count(DISTINCT range_km_wltp) > 1, corr(range_km_wltp, model_year) ** 2, NULL)
        AS r_squared
FROM range_sample
