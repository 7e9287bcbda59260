-- uses: aggregate_demand
WITH rounded AS (
    SELECT area_id, calendar_year, round(round(COLUMNS(* EXCLUDE (area_id, calendar_year)), 6))::BIGINT
    FROM aggregate_demand
    WHERE area_id IS NOT NULL
)
SELECT *,
    round(round(
        (bev_sessions * bev_kwh_per_session + phev_sessions * phev_kwh_per_session)
        / nullif(bev_sessions + phev_sessions, 0), 6
    ))::BIGINT AS ev_kwh_per_session,
    bev_sessions + phev_sessions AS ev_sessions
FROM rounded
ORDER BY area_id, calendar_year
