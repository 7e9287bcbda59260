-- uses: household_vehicles, climate_multipliers
SELECT area_id, if(count(*) >= 10, avg(wh_per_km), 175.7) AS wh_per_km, count(*) AS sample_size,
    annual_multiplier, january_multiplier, july_multiplier
FROM household_vehicles v JOIN climate_multipliers c ON c.municipality_id = area_id[:4]
WHERE powertrain = 'BEV' AND model_year > 2018 AND v.wh_per_km IS NOT NULL
GROUP BY ALL
