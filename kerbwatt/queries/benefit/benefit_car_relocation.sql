-- uses: household_vehicles
SELECT municipality_id AS registered_in, area_id[:4] AS driven_in, count(*) AS n,
    count(*) FILTER (powertrain = 'BEV') AS n_bev, count(*) FILTER (powertrain = 'PHEV') AS n_phev
FROM household_vehicles
WHERE is_benefit_car = 1
GROUP BY ALL
