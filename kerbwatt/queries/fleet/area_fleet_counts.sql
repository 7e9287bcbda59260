-- uses: household_fleet
SELECT area_id, vehicle_class, model_year,
    count(*) FILTER (powertrain = 'BEV') AS n_bev, count(*) FILTER (powertrain = 'PHEV') AS n_phev,
    count(*) FILTER (powertrain IN ('ICEV', 'OTHER')) AS n_other, count(*) AS n
FROM household_fleet
GROUP BY ALL
