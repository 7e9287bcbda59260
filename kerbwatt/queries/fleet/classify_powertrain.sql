-- uses: classified_vehicles
SELECT vehicle_id, vehicle_class, model_year, powertrain FROM classified_vehicles
