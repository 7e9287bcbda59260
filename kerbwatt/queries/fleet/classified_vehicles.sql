-- Every vehicle once, with its powertrain and all register columns.
WITH tidy AS (
    SELECT DISTINCT * REPLACE (upper(trim(vehicle_class, ' ')) AS vehicle_class, upper(trim(ev_label, ' ')) AS ev_label)
    FROM vehicles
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
