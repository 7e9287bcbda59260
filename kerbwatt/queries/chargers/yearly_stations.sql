-- The open stations as each year ended, placed where their lowest open outlet is.
WITH dated AS (
    SELECT *, year(make_timestamp(epoch_us(updated_at))) AS updated_year FROM outlet_records
), years AS (
    SELECT unnest(generate_series(min(updated_year), 2024))::INT AS calendar_year FROM dated
), states AS (
    SELECT * FROM dated JOIN years ON updated_year <= calendar_year
    QUALIFY row_number() OVER (PARTITION BY outlet_id, calendar_year ORDER BY updated_at DESC, record_id DESC) = 1
)
SELECT calendar_year, station_id, first(area_id ORDER BY outlet_id) AS area_id, first(x_m ORDER BY outlet_id) AS x_m,
    first(y_m ORDER BY outlet_id) AS y_m, count(*) AS outlets, sum(power_kw) AS total_kw
FROM states
WHERE in_service = 1
GROUP BY calendar_year, station_id
