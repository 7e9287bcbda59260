-- uses: parking_rate
SELECT area_id, property_id, base_rate, density_adj, rate,
    round(households * rate * if(building_class = 'multi_unit', 0.9 * 0.85, 1), 9) AS spaces
FROM parking_rate
