-- Every person's home in each year.
-- uses: dwellings
FROM residence_history WHERE register_year < 2023
UNION ALL BY NAME
SELECT residence.*, property_id, 2023 AS register_year FROM residence LEFT JOIN dwellings USING (person_id)
