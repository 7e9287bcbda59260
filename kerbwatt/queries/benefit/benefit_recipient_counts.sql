SELECT area_id, max(municipality_id) AS municipality_id, count(*) AS recipients
FROM income JOIN residence USING (person_id) JOIN persons USING (person_id)
WHERE car_benefit > 0 AND register_year = 2022
GROUP BY area_id
