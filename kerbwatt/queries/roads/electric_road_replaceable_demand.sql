-- uses: public_energy, electric_road_coverage
SELECT e.area_id, calendar_year, coalesce(sum(energy), 0) AS kwh_pp,
    coalesce(sum(energy * energy_coverage), 0) AS replaceable_kwh,
    if(kwh_pp > 0, replaceable_kwh / kwh_pp, NULL) AS replaceable_share
FROM public_energy e
JOIN residence ON person_id = driver_id
LEFT JOIN electric_road_coverage ON cell_x = floor(x_m / 1000) AND cell_y = floor(y_m / 1000)
WHERE is_mud = 1 AND e.area_id IS NOT NULL
GROUP BY e.area_id, calendar_year
