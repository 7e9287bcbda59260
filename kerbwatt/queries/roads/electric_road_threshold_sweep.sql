-- uses: counted_traversals
SELECT min_capacity,
    (SELECT count(*) FROM road_links WHERE capacity >= min_capacity) AS links,
    (SELECT coalesce(sum(length_m / 1000), 0) FROM road_links WHERE capacity >= min_capacity AND length_m > 0)
        AS network_km,
    (SELECT coalesce(sum(km), 0) FROM counted_traversals WHERE capacity >= min_capacity) AS vehicle_km,
    (SELECT coalesce(sum(km), 0) FROM counted_traversals WHERE capacity >= min_capacity AND is_mud = 1)
        AS mud_vehicle_km,
    (SELECT sum(if(capacity >= min_capacity, km, 0)) / sum(km) FROM counted_traversals WHERE is_mud = 1) AS mud_share
FROM (SELECT DISTINCT capacity AS min_capacity FROM road_links WHERE capacity IS NOT NULL)
