-- uses: vehicle_features
WITH new_cars AS (
    SELECT DISTINCT area_id, base_kwh_per_km, unnest(range(2022, 2036) || [2040, 2045, 2050])::INT AS model_year
    FROM vehicle_features
    WHERE area_id IS NOT NULL
)
SELECT area_id, model_year, base_kwh_per_km * 0.995 ** (model_year - 2023) AS kwh_per_km,
    400 + (model_year - 2020) * 700 / 30 AS range_km,
    range_km * kwh_per_km AS bev_battery_kwh, 0.2 * bev_battery_kwh AS phev_battery_kwh
FROM new_cars
