-- The true counts that approx_household_counts estimates.
WITH placed AS (
    SELECT *, unnest(['area', 'municipality', 'country']) AS geo_level, unnest([area_id, area_id[:4], NULL]) AS geo_id
    FROM housing JOIN residence USING (person_id)
    WHERE area_id IS NOT NULL
)
SELECT geo_level, geo_id, count(DISTINCT person_id) AS residents,
    count(DISTINCT coalesce(dwelling_id, property_id)) AS households, count(DISTINCT property_id) AS properties
FROM placed
GROUP BY ALL
