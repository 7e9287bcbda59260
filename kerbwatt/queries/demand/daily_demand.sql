-- uses: charging_demand_forecast
SELECT area_id, calendar_year, bev_sessions / 365 AS bev_sessions_per_day,
    phev_sessions / 365 AS phev_sessions_per_day, ev_sessions / 365 AS sessions_per_day,
    (bev_kwh_pp + phev_kwh_pp) / 365 AS kwh_per_day
FROM charging_demand_forecast
