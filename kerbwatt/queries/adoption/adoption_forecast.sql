-- uses: fleet_age_distribution, local_calibration, population_index, sales_share_curve
WITH terms AS (
    SELECT area_id, vehicle_class, calendar_year, age, age_share, coalesce(n * pop_index, 0) AS total,
        (calendar_year - 2023) / 27 AS w,
        (w + (1 - w) * bev_ratio) * coalesce(bev_share, 0) AS bev,
        (w + (1 - w) * phev_ratio) * coalesce(phev_share, 0) AS phev
    FROM fleet_age_distribution
    JOIN local_calibration USING (area_id, vehicle_class)
    JOIN population_index ON municipality_id = area_id[:4] AND calendar_year BETWEEN 2022 AND 2050
    LEFT JOIN sales_share_curve ON model_year = if(age >= 0, calendar_year - age, NULL)
)
SELECT area_id, vehicle_class, calendar_year, age, calendar_year - age AS model_year, age_share, total,
    least(1, bev) AS bev_share, least(total, total * bev) AS bev_count,
    least(1, phev) AS phev_share, least(total, total * phev) AS phev_count
FROM terms
