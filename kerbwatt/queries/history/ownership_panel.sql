-- uses: yearly_homes, yearly_cars, yearly_stations, parking_overflow
WITH owned AS (
    SELECT person_id, register_year, count(*) AS n, sum(is_plugin) AS n_plugins FROM yearly_cars GROUP BY ALL
), walks AS (
    SELECT person_id, register_year, min(sqrt((h.x_m - s.x_m) ** 2 + (h.y_m - s.y_m) ** 2)) AS walk_m
    FROM yearly_homes h JOIN yearly_stations s ON calendar_year = register_year
    GROUP BY ALL
)
SELECT person_id, register_year, area_id, property_id, x_m, y_m, coalesce(n, 0) AS cars,
    coalesce(n_plugins, 0)::BIGINT AS plugins,
    if(x_m + y_m IS NULL, NULL, coalesce(walk_m <= 400, false))::INT AS covered,
    coalesce(public_cars > 0, false)::INT AS public_parking
FROM yearly_homes
LEFT JOIN owned USING (person_id, register_year)
LEFT JOIN walks USING (person_id, register_year)
LEFT JOIN parking_overflow USING (area_id, property_id)
