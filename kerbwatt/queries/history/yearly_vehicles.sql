-- Every vehicle once in each year that has it, with its powertrain.
WITH snapshots AS (
    FROM vehicle_history WHERE register_year < 2023
    UNION ALL BY NAME
    SELECT *, 2023 AS register_year FROM vehicles
), tidy AS (
    SELECT DISTINCT vehicle_id, register_year, owner_id, status, model_year, fuel1, fuel2,
        upper(trim(vehicle_class, ' ')) AS vehicle_class, upper(trim(ev_label, ' ')) AS ev_label
    FROM snapshots
)
SELECT *,
    -- The register's labels and fuel codes; 3 is electric and 0 none.
    CASE
        WHEN ev_label = 'LADDHYBRID' THEN 'PHEV'
        WHEN fuel1 <> 3 OR ev_label = 'ELHYBRID' THEN 'ICEV'
        WHEN (fuel1 = 3 AND fuel2 = 0) OR ev_label = 'EL' THEN 'BEV'
        ELSE 'OTHER'
    END AS powertrain
FROM tidy
