-- uses: property_profile
SELECT *,
    -- Spaces per household: the same for all houses, and by the last build year of each period for flats.
    CASE
        WHEN building_class <> 'multi_unit' THEN 2.0
        WHEN build_year <= 1945 THEN 0.20
        WHEN build_year <= 1960 THEN 0.35
        WHEN build_year <= 1975 THEN 0.85
        WHEN build_year <= 1990 THEN 0.75
        WHEN build_year <= 2005 THEN 0.65
        WHEN build_year <= 2020 THEN 0.50
        ELSE 0.55
    END::DOUBLE AS base_rate,
    -- What is added to that, by people per square kilometre.
    CASE
        WHEN pop_density >= 10000 THEN -0.20
        WHEN pop_density >= 5000 THEN -0.15
        WHEN pop_density >= 2000 THEN -0.10
        WHEN pop_density >= 1000 THEN -0.05
        WHEN pop_density >= 200 THEN 0
        ELSE 0.10
    END::DOUBLE AS density_adj,
    if(building_class = 'multi_unit', least(1.2, greatest(0.1, base_rate + density_adj)), base_rate + density_adj)
        AS rate
FROM property_profile
