-- uses: project_vehicle_years, vehicle_features
WITH terms AS (
    SELECT y.*, pop_index AS g, p_public AS p, is_mud AS m, electric_share AS u, bev_share AS b, phev_share AS h,
        if($grow_sessions, pop_index, 1) AS growth
    FROM project_vehicle_years y JOIN vehicle_features USING (vehicle_id)
)
SELECT area_id, calendar_year,
    sum(g) AS vehicles, sum(g * m) AS vehicles_mud, sum(g * p) AS vehicles_pp,
    sum(g * b) AS bev, sum(g * b * m) AS bev_mud, sum(g * b * p) AS bev_pp,
    sum(g * b * kwh) AS bev_kwh, sum(g * b * kwh * m) AS bev_kwh_mud, sum(g * b * kwh * p) AS bev_kwh_pp,
    sum(b * p * bev_session_kwh) / nullif(sum(b * p), 0) AS bev_kwh_per_session,
    sum(growth * b * p * kwh / nullif(bev_session_kwh, 0)) AS bev_sessions,
    sum(g * h) AS phev, sum(g * h * m) AS phev_mud, sum(g * h * p) AS phev_pp,
    sum(g * h * u * kwh) AS phev_kwh, sum(g * h * u * kwh * m) AS phev_kwh_mud,
    sum(g * h * u * kwh * p) AS phev_kwh_pp,
    sum(h * p * phev_session_kwh) / nullif(sum(h * p), 0) AS phev_kwh_per_session,
    sum(growth * h * p * u * kwh / nullif(phev_session_kwh, 0)) AS phev_sessions
FROM terms
GROUP BY area_id, calendar_year
