SELECT link_id, from_x_m, from_y_m, to_x_m, to_y_m, if(capacity > 2000, 1, 0) AS is_electric,
    count(agent_id) AS passages, count(*) FILTER (is_mud = 1) AS mud_passages,
    if(length_m > 0, passages * length_m / 1000, NULL) AS vehicle_km
FROM road_links LEFT JOIN (SELECT DISTINCT * FROM traversals) USING (link_id)
GROUP BY link_id, from_x_m, from_y_m, to_x_m, to_y_m, capacity, length_m
