-- uses: household_vehicles
SELECT vehicle_id, owner_id, owner_org_id, benefit_user_id, is_benefit_car, driver_id, area_id, vehicle_class,
    model_year, powertrain
FROM household_vehicles
