-- The household fleet with all register columns.
-- uses: classified_vehicles, match_benefit_cars
WITH used AS (
    SELECT v.*, m.person_id AS benefit_user_id, (m.person_id IS NOT NULL)::INT AS is_benefit_car,
        coalesce(owner_id, m.person_id) AS driver_id
    FROM classified_vehicles v LEFT JOIN match_benefit_cars m USING (vehicle_id)
    WHERE (status = 2 AND owner_id IS NOT NULL) OR m.person_id IS NOT NULL
)
SELECT used.*, area_id FROM used LEFT JOIN residence ON person_id = driver_id
