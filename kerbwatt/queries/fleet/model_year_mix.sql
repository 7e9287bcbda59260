-- uses: classified_vehicles
SELECT vehicle_class, model_year, count(*) AS n,
    count(*) FILTER (powertrain = 'BEV') / n AS bev_share,
    count(*) FILTER (powertrain = 'PHEV') / n AS phev_share
FROM classified_vehicles
WHERE status = 2
GROUP BY vehicle_class, model_year
