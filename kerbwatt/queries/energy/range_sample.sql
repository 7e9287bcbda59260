-- The cars on which the history of ranges rests.
-- uses: classified_vehicles
SELECT model_year, range_km_wltp
FROM classified_vehicles
WHERE powertrain = 'BEV' AND vehicle_class = 'PB' AND model_year BETWEEN 2014 AND 2023 AND range_km_wltp IS NOT NULL
