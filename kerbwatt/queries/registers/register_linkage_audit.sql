-- uses: household_vehicles, population_index, climate_multipliers
WITH outcomes AS (
    SELECT municipality_id,
        CASE
            WHEN driver_id NOT IN (SELECT person_id FROM residence) THEN 'no_residence'
            WHEN area_id IS NULL THEN 'no_area'
            WHEN area_id[:4] NOT IN (SELECT municipality_id FROM population_index) THEN 'no_population'
            WHEN area_id[:4] NOT IN (SELECT municipality_id FROM climate_multipliers WHERE annual_c IS NOT NULL)
                THEN 'no_climate'
            WHEN driver_id NOT IN (SELECT person_id FROM housing) THEN 'no_housing'
            WHEN driver_id IN (SELECT person_id FROM housing WHERE property_id IS NULL) THEN 'no_property'
            ELSE 'linked'
        END AS outcome
    FROM household_vehicles
)
SELECT municipality_id, outcome, count(*) AS n, n / sum(n) OVER (PARTITION BY municipality_id) AS fleet_share
FROM outcomes
GROUP BY municipality_id, outcome
