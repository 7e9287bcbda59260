-- uses: station_summary, household_fleet, vehicle_features, project_vehicle_years
WITH RECURSIVE drivable AS (
    FROM road_links WHERE from_node IS NOT NULL AND to_node IS NOT NULL AND length_m > 0
), ends(node, x, y) AS (
    SELECT from_node, from_x_m, from_y_m FROM drivable UNION SELECT to_node, to_x_m, to_y_m FROM drivable
), places AS (
    SELECT 'home' AS kind, person_id AS id, x_m, y_m FROM residence
    UNION ALL
    SELECT 'station', station_id, x_m, y_m FROM station_summary WHERE power_band = 'high'
), attached AS MATERIALIZED (
    SELECT kind, id, unnest(min({gap: sqrt((x_m - x) ** 2 + (y_m - y) ** 2), node: node}))
    FROM places, ends
    WHERE x_m + y_m + x + y IS NOT NULL
    GROUP BY kind, id
), best(node, rest_m) USING KEY (node) AS (
    SELECT node, min(gap) FROM attached WHERE kind = 'station' GROUP BY node
    UNION ALL
    SELECT from_node, min(ahead.rest_m + length_m)
    FROM best ahead
    JOIN drivable ON to_node = ahead.node
    LEFT JOIN recurring.best known ON known.node = from_node
    WHERE known.rest_m IS NULL OR ahead.rest_m + length_m < known.rest_m
    GROUP BY from_node
), routes AS (
    SELECT id AS driver_id, gap + rest_m AS route_m FROM attached JOIN best USING (node) WHERE kind = 'home'
), trips AS (
    SELECT f.area_id, p_public, route_m, bev_share * p_public * kwh / nullif(bev_session_kwh, 0) AS n
    FROM household_fleet f
    JOIN vehicle_features USING (vehicle_id)
    JOIN project_vehicle_years USING (vehicle_id)
    LEFT JOIN routes USING (driver_id)
    WHERE calendar_year = 2035 AND f.area_id IS NOT NULL
)
SELECT area_id, coalesce(sum(n), 0) AS sessions, coalesce(sum(n) FILTER (route_m IS NULL), 0) AS unrouted_sessions,
    coalesce(sum(n * 2 * route_m / 1000), 0) AS detour_km, max(route_m) FILTER (p_public > 0) AS longest_route_m
FROM trips
GROUP BY area_id
