WITH states AS (
    SELECT * FROM outlet_records
    WHERE updated_at < TIMESTAMPTZ '2025-08-20 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY updated_at DESC, record_id DESC) = 1
)
SELECT station_id, first(area_id ORDER BY outlet_id) AS area_id, first(x_m ORDER BY outlet_id) AS x_m,
    first(y_m ORDER BY outlet_id) AS y_m, count(*) AS outlets, sum(power_kw) AS total_kw, avg(power_kw) AS avg_kw,
    CASE
        WHEN round(avg_kw, 6) < 22 THEN 'low'
        WHEN round(avg_kw, 6) <= 100 THEN 'middle'
        WHEN round(avg_kw, 6) > 100 THEN 'high'
    END AS power_band
FROM states
WHERE in_service = 1
GROUP BY station_id
