-- uses: household_fleet, dwellings, $spaces_from
WITH supply AS (SELECT area_id, property_id, round(spaces * $spaces_factor, 9) AS spaces FROM $spaces_from)
SELECT area_id, property_id, count(*) AS cars, spaces,
    least(spaces, cars) AS private_cars, greatest(0, cars - spaces) AS public_cars
FROM household_fleet JOIN dwellings ON person_id = driver_id JOIN supply USING (area_id, property_id)
GROUP BY area_id, property_id, spaces
