-- uses: vehicle_features, adoption_forecast, population_index
WITH slots AS (
    SELECT *, unnest(range(2022, 2036) || [2040, 2045, 2050])::INT AS calendar_year, area_id[:4] AS municipality_id
    FROM vehicle_features
), shares AS (
    SELECT area_id, vehicle_class, age, calendar_year,
        if($clamp_shares, greatest(0, bev_share), bev_share) AS bev,
        if($clamp_shares, least(1 - bev, greatest(0, phev_share)), phev_share) AS phev
    FROM adoption_forecast
)
SELECT vehicle_id, calendar_year, area_id, calendar_year - age AS model_year,
    base_kwh_per_km * 0.995 ** (model_year - 2023) AS kwh_per_km,
    greatest(100, 400 + (model_year - 2020) * 700 / 30) AS range_km,
    range_km * kwh_per_km AS battery_kwh, km * kwh_per_km * climate AS kwh,
    (0.75 * range_km - 50) * kwh_per_km AS bev_session_kwh,
    ($phev_fill * range_km - 10) * kwh_per_km AS phev_session_kwh,
    bev AS bev_share, phev AS phev_share, pop_index
FROM slots
LEFT JOIN shares USING (area_id, vehicle_class, age, calendar_year)
LEFT JOIN population_index USING (municipality_id, calendar_year)
