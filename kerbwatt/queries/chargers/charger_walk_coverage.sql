-- uses: station_distances
SELECT person_id, area_id, if(x_m + y_m IS NULL, NULL, count(station_id)) AS stations_in_reach,
    min(distance_m) AS nearest_m, (stations_in_reach > 0)::INT AS covered
FROM residence LEFT JOIN (FROM station_distances WHERE distance_m <= 400) USING (person_id)
GROUP BY person_id, area_id, x_m, y_m
