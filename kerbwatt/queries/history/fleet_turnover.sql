-- uses: yearly_vehicles
WITH active AS (
    FROM yearly_vehicles WHERE status = 2
), counts AS (
    SELECT v.register_year, v.vehicle_class, v.powertrain, v.register_year + 1 - v.model_year AS age, count(*) AS n,
        count(*) - count(later.vehicle_id) AS retired
    FROM active v
    LEFT JOIN active later ON later.vehicle_id = v.vehicle_id AND later.register_year = v.register_year + 1
    WHERE v.register_year + 1 IN (SELECT register_year FROM yearly_vehicles UNION SELECT 2023)
    GROUP BY ALL
)
SELECT register_year, vehicle_class, powertrain, age, n,
    n / sum(n) OVER (PARTITION BY register_year, vehicle_class) AS age_share, retired,
    n * sum(retired) OVER same_age / sum(n) OVER same_age AS expected_retired,
    if(age IS NULL, NULL, product(1 - retired / n) OVER up_to_age) AS survival
FROM counts
WINDOW same_age AS (PARTITION BY register_year, vehicle_class, age),
    up_to_age AS (PARTITION BY register_year, vehicle_class, powertrain ORDER BY age NULLS LAST)
