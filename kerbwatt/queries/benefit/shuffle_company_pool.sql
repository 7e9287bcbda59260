-- uses: classified_vehicles
SELECT vehicle_id, if(powertrain = 'ICEV', 'OTHER', powertrain) AS stratum,
    row_number() OVER (PARTITION BY stratum ORDER BY md5('$seed:vehicle:' || vehicle_id), vehicle_id) AS match_rank
FROM classified_vehicles
WHERE status = 2 AND vehicle_class = 'PB' AND owner_id IS NULL AND model_year > 2019
