-- The active private cars of each year.
-- uses: yearly_vehicles
SELECT vehicle_id, register_year, owner_id AS person_id, model_year, (powertrain IN ('BEV', 'PHEV'))::INT AS is_plugin
FROM yearly_vehicles
WHERE status = 2 AND vehicle_class = 'PB' AND owner_id IS NOT NULL
