-- uses: public_energy, nearest_station, station_summary
WITH customers AS (
    SELECT * FROM public_energy JOIN nearest_station ON person_id = driver_id WHERE distance_m <= 400
)
SELECT station_id, calendar_year, count(vehicle_id) AS vehicles, coalesce(sum(energy), 0) / 365 AS kwh_per_day,
    kwh_per_day / nullif(24 * total_kw, 0) AS utilisation
FROM (SELECT *, unnest([2025, 2035]) AS calendar_year FROM station_summary)
LEFT JOIN customers USING (station_id, calendar_year)
GROUP BY station_id, calendar_year, total_kw
