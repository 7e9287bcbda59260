WITH RECURSIVE best(node_id, distance_m) USING KEY (node_id) AS (
    SELECT DISTINCT from_node, 0::DOUBLE FROM road_links WHERE capacity > 2000 AND from_node IS NOT NULL
    UNION ALL
    SELECT from_node, min(ahead.distance_m + length_m)
    FROM best ahead
    JOIN road_links ON to_node = ahead.node_id AND from_node IS NOT NULL AND length_m > 0
    LEFT JOIN recurring.best known ON known.node_id = from_node
    WHERE known.distance_m IS NULL OR ahead.distance_m + length_m < known.distance_m
    GROUP BY from_node
)
SELECT node_id, distance_m
FROM (SELECT DISTINCT unnest([from_node, to_node]) AS node_id FROM road_links) LEFT JOIN best USING (node_id)
WHERE node_id IS NOT NULL
