-- uses: household_vehicles, dwellings, area_consumption, climate_multipliers, public_parking_probability
WITH in_flats AS (SELECT person_id FROM residence JOIN dwellings USING (person_id) WHERE dwelling_type LIKE 'FLER%')
SELECT vehicle_id, v.area_id, vehicle_class, (driver_id IN (FROM in_flats))::INT AS is_mud, 2024 - model_year AS age,
    10 * distance_10km * CASE
        WHEN model_year < 2023 THEN 1
        WHEN first_registered < DATE '2024-01-01' THEN 365 / (DATE '2024-01-01' - first_registered)
    END AS km,
    coalesce(area_consumption.wh_per_km, 175.7) / 1000 AS base_kwh_per_km, c.annual_multiplier AS climate, p_public,
    if(is_benefit_car = 1, 0.15, 0.5)::DOUBLE AS electric_share
FROM household_vehicles v
LEFT JOIN area_consumption USING (area_id)
LEFT JOIN climate_multipliers c ON c.municipality_id = v.area_id[:4]
LEFT JOIN public_parking_probability USING (vehicle_id)
