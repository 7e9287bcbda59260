-- uses: classified_vehicles
SELECT model_year, avg((powertrain = 'BEV')::INT) AS bev_share, avg((powertrain = 'PHEV')::INT) AS phev_share,
    avg((powertrain IN ('ICEV', 'OTHER'))::INT) AS icev_share
FROM classified_vehicles
WHERE model_year < 2024
GROUP BY model_year
