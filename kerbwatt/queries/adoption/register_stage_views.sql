-- uses: adoption_forecast, local_calibration, area_consumption
SELECT area_id, sum(total) AS cars, sum(bev_count) AS bev_cars, bev_ratio, wh_per_km
FROM adoption_forecast
JOIN local_calibration USING (area_id, vehicle_class)
LEFT JOIN area_consumption USING (area_id)
WHERE vehicle_class = 'PB' AND calendar_year = 2035
GROUP BY ALL
