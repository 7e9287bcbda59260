-- Every traversal of a link of known length, once.
SELECT *, length_m / 1000 AS km, if(capacity > 2000, km, 0) AS on_network_km,
    floor(home_x_m / 1000)::BIGINT AS cell_x, floor(home_y_m / 1000)::BIGINT AS cell_y
FROM (SELECT DISTINCT * FROM traversals) JOIN road_links USING (link_id)
WHERE length_m > 0
