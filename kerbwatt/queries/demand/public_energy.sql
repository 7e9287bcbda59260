-- Each vehicle's public charging energy in each year.
-- uses: household_fleet, vehicle_features, project_vehicle_years
SELECT vehicle_id, driver_id, f.area_id, calendar_year, is_mud, p_public,
    pop_index * p_public * kwh * (bev_share + phev_share * electric_share) AS energy
FROM household_fleet f JOIN vehicle_features USING (vehicle_id) JOIN project_vehicle_years USING (vehicle_id)
