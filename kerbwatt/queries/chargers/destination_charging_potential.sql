-- uses: agent_electric_road_gaps, station_summary
WITH steps AS (
    SELECT *, (epoch_us(lead(entered_at) OVER day) - epoch_us(entered_at)) / 3600e6 AS hours,
        last_value(if(to_x_m + to_y_m IS NULL, NULL, {x: to_x_m, y: to_y_m}) IGNORE NULLS) OVER day AS place
    FROM (SELECT DISTINCT * FROM traversals) LEFT JOIN road_links USING (link_id)
    WINDOW day AS (PARTITION BY agent_id ORDER BY step_no)
), stops AS (
    SELECT agent_id, hours, place.x, place.y
    FROM steps
    WHERE hours >= 4 AND is_mud = 1 AND sqrt((place.x - home_x_m) ** 2 + (place.y - home_y_m) ** 2) > 1000
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY hours DESC, step_no) = 1
), served AS (
    SELECT *, EXISTS (FROM station_summary WHERE sqrt((x - x_m) ** 2 + (y - y_m) ** 2) <= 400) AS covered FROM stops
)
SELECT floor(x / 1000)::BIGINT AS cell_x, floor(y / 1000)::BIGINT AS cell_y, count(*) AS agents,
    sum(hours) AS parked_hours, coalesce(sum(g.vehicle_km), 0) AS vehicle_km,
    count(*) FILTER (covered) AS covered_agents, coalesce(sum(g.vehicle_km) FILTER (covered), 0) AS covered_km
FROM served LEFT JOIN agent_electric_road_gaps g USING (agent_id)
GROUP BY cell_x, cell_y
