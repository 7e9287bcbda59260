-- uses: classified_vehicles
SELECT count(*) FILTER (powertrain = 'BEV') / greatest(1, count(*)) AS leased_bev_share,
    count(*) FILTER (powertrain = 'PHEV') / greatest(1, count(*)) AS leased_phev_share
FROM classified_vehicles
WHERE status = 2 AND vehicle_class = 'PB' AND owner_id IS NULL AND leased = 1
