-- uses: electric_road_links
WITH RECURSIVE ends AS MATERIALIZED (
    SELECT link_id, unnest([from_node, to_node]) AS node FROM road_links
    WHERE capacity > 2000 AND from_node IS NOT NULL AND to_node IS NOT NULL
), touching AS MATERIALIZED (
    SELECT DISTINCT a.link_id AS a, b.link_id AS b FROM ends a JOIN ends b USING (node)
), reached(origin, link_id) AS (
    SELECT a, a FROM touching GROUP BY a HAVING a = min(b)
    UNION
    SELECT origin, b FROM reached JOIN touching ON a = link_id
), members AS (
    SELECT link_id, min(origin) AS corridor_id FROM reached GROUP BY link_id
)
SELECT corridor_id, count(*) AS links,
    (SELECT count(DISTINCT node) FROM ends JOIN members o USING (link_id) WHERE o.corridor_id = m.corridor_id) AS nodes,
    sum(if(length_m > 0, length_m / 1000, 0)) AS network_km, coalesce(sum(vehicle_km), 0) AS vehicle_km
FROM members m JOIN road_links USING (link_id) JOIN electric_road_links USING (link_id)
GROUP BY corridor_id
