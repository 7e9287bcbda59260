-- uses: daily_demand, station_summary
SELECT area_id, calendar_year, sessions_per_day, kwh_per_day, count(station_id) AS stations,
    coalesce(sum(s.outlets), 0)::BIGINT AS outlets, coalesce(sum(s.total_kw), 0) AS total_kw,
    sessions_per_day / nullif(sum(s.outlets), 0) AS sessions_per_outlet,
    kwh_per_day / nullif(sum(s.total_kw), 0) AS hours_needed
FROM daily_demand LEFT JOIN station_summary s USING (area_id)
GROUP BY area_id, calendar_year, sessions_per_day, kwh_per_day
