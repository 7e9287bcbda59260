-- The distance from every resident to every station.
-- uses: station_summary
SELECT person_id, station_id, sqrt((r.x_m - s.x_m) ** 2 + (r.y_m - s.y_m) ** 2) AS distance_m
FROM residence r, station_summary s
WHERE distance_m IS NOT NULL
