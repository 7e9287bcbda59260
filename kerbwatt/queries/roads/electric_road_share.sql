-- uses: counted_traversals
SELECT cell_x, cell_y, count(DISTINCT agent_id) AS agents, sum(km) AS vehicle_km, sum(on_network_km) AS electric_km,
    electric_km / vehicle_km AS electric_share
FROM counted_traversals
WHERE cell_x IS NOT NULL AND cell_y IS NOT NULL
GROUP BY cell_x, cell_y
