-- uses: station_distances
WITH best AS (
    SELECT person_id, min({'distance_m': distance_m, 'station_id': station_id}) AS found
    FROM station_distances
    GROUP BY person_id
)
SELECT person_id, found.station_id, found.distance_m FROM residence LEFT JOIN best USING (person_id)
