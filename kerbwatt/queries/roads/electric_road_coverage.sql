-- uses: grid_traffic
SELECT *, electric_km / vehicle_km AS electric_share, least(1, 2 * electric_share) AS energy_coverage,
    CASE
        WHEN round(electric_share, 9) < 0.2 THEN 'pink'
        WHEN round(electric_share, 9) < 0.3 THEN 'white'
        WHEN round(electric_share, 9) < 0.5 THEN 'yellow'
        ELSE 'green'
    END AS band
FROM grid_traffic
