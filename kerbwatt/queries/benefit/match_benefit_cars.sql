-- uses: assign_powertrain_by_quota, shuffle_company_pool
SELECT vehicle_id, person_id, stratum
FROM assign_powertrain_by_quota JOIN shuffle_company_pool USING (stratum, match_rank)
