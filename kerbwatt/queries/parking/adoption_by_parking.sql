-- uses: household_fleet, vehicle_features, model_year_mix
SELECT is_mud,
    CASE
        WHEN round(p_public, 9) >= 0.5 THEN 'public'
        WHEN round(p_public, 9) > 0 THEN 'mixed'
        WHEN round(p_public, 9) = 0 THEN 'private'
        ELSE 'unknown'
    END AS parking_band,
    count(*) AS n, count(*) FILTER (powertrain IN ('BEV', 'PHEV')) AS observed,
    sum(bev_share + phev_share) AS expected, coalesce(observed / nullif(expected, 0), 1) AS ratio
FROM household_fleet f JOIN model_year_mix USING (vehicle_class, model_year) JOIN vehicle_features USING (vehicle_id)
WHERE is_benefit_car = 0 AND f.vehicle_class = 'PB'
GROUP BY is_mud, parking_band
