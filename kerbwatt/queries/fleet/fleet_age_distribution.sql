-- uses: area_fleet_counts
SELECT area_id, vehicle_class, 2024 - model_year AS age, n, n / sum(n) OVER (PARTITION BY area_id) AS age_share
FROM area_fleet_counts
