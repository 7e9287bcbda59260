WITH states AS (
    SELECT *, (station_id, area_id, x_m, y_m, power_kw, in_service) AS state FROM outlet_records
    QUALIFY row_number() OVER (PARTITION BY outlet_id, updated_at ORDER BY record_id DESC) = 1
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY outlet_id ORDER BY updated_at)
)
SELECT outlet_id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY outlet_id ORDER BY updated_at) AS valid_to,
    station_id, area_id, x_m, y_m, power_kw, in_service
FROM starts
