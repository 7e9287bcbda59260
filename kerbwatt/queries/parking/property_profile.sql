-- uses: dwellings
SELECT area_id, property_id, count(DISTINCT coalesce(dwelling_id, property_id)) AS households,
    min(build_year) AS build_year,
    CASE
        WHEN count(*) FILTER (dwelling_type LIKE 'FLER%' OR dwelling_type LIKE 'SPEC%') > 0 THEN 'multi_unit'
        WHEN count(*) FILTER (dwelling_type LIKE 'SMAHUS%') = count(*) THEN 'house'
        ELSE 'other'
    END AS building_class,
    pop_density
FROM dwellings LEFT JOIN residence USING (person_id) LEFT JOIN areas USING (area_id)
GROUP BY area_id, property_id, pop_density
