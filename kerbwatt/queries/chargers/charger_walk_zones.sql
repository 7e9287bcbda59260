-- uses: station_summary
WITH RECURSIVE touching AS MATERIALIZED (
    SELECT a.station_id AS a, b.station_id AS b FROM station_summary a, station_summary b
    WHERE sqrt((a.x_m - b.x_m) ** 2 + (a.y_m - b.y_m) ** 2) <= 800
), reached(origin, station_id) AS (
    SELECT a, a FROM touching GROUP BY a HAVING a = min(b)
    UNION
    SELECT origin, b FROM reached JOIN touching ON a = station_id
)
SELECT station_id, x_m, y_m, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_stations,
    (sum(outlets) OVER (PARTITION BY zone_id))::BIGINT AS zone_outlets
FROM station_summary JOIN (SELECT station_id, min(origin) AS zone_id FROM reached GROUP BY ALL) USING (station_id)
