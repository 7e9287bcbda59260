-- uses: charging_demand_forecast
SELECT area_id, x_m, y_m,
    a.ev_sessions / 365 AS sessions_per_day_2025, b.ev_sessions / 365 AS sessions_per_day_2035,
    sessions_per_day_2025::DECIMAL(20, 1) || '->' || sessions_per_day_2035::DECIMAL(20, 1) AS label,
    a.vehicles AS vehicles_2025, a.vehicles_mud AS vehicles_mud_2025, a.vehicles_pp AS vehicles_pp_2025,
    a.bev AS bev_2025, a.bev_mud AS bev_mud_2025, a.bev_pp AS bev_pp_2025,
    a.phev AS phev_2025, a.phev_mud AS phev_mud_2025, a.phev_pp AS phev_pp_2025,
    b.vehicles AS vehicles_2035, b.vehicles_mud AS vehicles_mud_2035, b.vehicles_pp AS vehicles_pp_2035,
    b.bev AS bev_2035, b.bev_mud AS bev_mud_2035, b.bev_pp AS bev_pp_2035,
    b.phev AS phev_2035, b.phev_mud AS phev_mud_2035, b.phev_pp AS phev_pp_2035
FROM charging_demand_forecast a JOIN charging_demand_forecast b USING (area_id) LEFT JOIN areas USING (area_id)
WHERE a.calendar_year = 2025 AND b.calendar_year = 2035
