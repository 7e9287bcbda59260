-- uses: household_fleet, dwellings, parking_overflow
SELECT vehicle_id, public_cars / cars AS p_public
FROM household_fleet JOIN dwellings ON person_id = driver_id JOIN parking_overflow USING (area_id, property_id)
