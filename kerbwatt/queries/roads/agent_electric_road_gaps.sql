-- uses: counted_traversals
WITH numbered AS (
    SELECT *, count(*) FILTER (capacity > 2000) OVER (PARTITION BY agent_id ORDER BY step_no) AS run
    FROM counted_traversals
), runs AS (
    SELECT agent_id, sum(km) AS km, sum(on_network_km) AS on_km, sum(km) FILTER (on_network_km = 0) AS off_km
    FROM numbered
    GROUP BY agent_id, run
)
SELECT agent_id, sum(km) AS vehicle_km, sum(on_km) AS electric_km,
    least(1, 2 * electric_km / vehicle_km) AS energy_coverage,
    count(off_km) AS stretches, coalesce(max(off_km), 0) AS longest_stretch_km
FROM runs
GROUP BY agent_id
