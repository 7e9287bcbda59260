-- All the distances whose quantiles approx_mileage_quantiles estimates.
-- uses: household_fleet, vehicle_features
SELECT area_id[:4] AS municipality_id, powertrain, list(km ORDER BY km) AS km
FROM household_fleet JOIN vehicle_features USING (vehicle_id, area_id)
WHERE km IS NOT NULL
GROUP BY ALL
