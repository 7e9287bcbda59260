-- uses: classified_vehicles, dwellings
WITH owners AS (
    SELECT person_id AS owner_id, area_id, dwelling_type
    FROM persons LEFT JOIN residence USING (person_id) LEFT JOIN dwellings USING (person_id)
    WHERE register_year = 2023
)
SELECT area_id, model_year, dwelling_type, count(*) AS n,
    count(*) FILTER (powertrain = 'BEV') AS n_bev, count(*) FILTER (powertrain = 'PHEV') AS n_phev
FROM classified_vehicles v LEFT JOIN owners USING (owner_id)
WHERE status = 2 AND vehicle_class = 'PB' AND v.owner_id IS NOT NULL
GROUP BY ALL
