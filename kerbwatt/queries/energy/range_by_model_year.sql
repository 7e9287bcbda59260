-- uses: range_sample
SELECT model_year, count(*) AS n, avg(range_km_wltp) AS avg_range_km FROM range_sample GROUP BY model_year
