-- uses: parking_rate
WITH published AS (
    SELECT *, if(building_class = 'multi_unit', 0.9 * 0.85, 1) AS usable,
        -- What the published table adds to the base rate, by people per square kilometre.
        CASE
            WHEN pop_density >= 10000 THEN -0.20
            WHEN pop_density >= 5000 THEN -0.10
            WHEN pop_density >= 2000 THEN 0
            WHEN pop_density >= 1000 THEN 0.05
            ELSE 0.10
        END AS change,
        if(building_class = 'multi_unit', greatest(0.1, base_rate + change), 2) AS published_rate
    FROM parking_rate
)
SELECT area_id, property_id, published_rate AS rate, round(households * published_rate * usable, 9) AS spaces,
    round(households * published.rate * usable, 9) AS coded_spaces
FROM published
