WITH cases AS (
    SELECT 'coded' AS scenario, * FROM {{aggregate_demand seed=42}}
    UNION ALL SELECT 'phev_battery_30', * FROM {{aggregate_demand phev_fill=0.27}}
    UNION ALL SELECT 'published_parking', * FROM {{aggregate_demand spaces_from=published_parking_rate}}
    UNION ALL SELECT 'clamped_shares', * FROM {{aggregate_demand clamp_shares=true}}
    UNION ALL SELECT 'grown_sessions', * FROM {{aggregate_demand grow_sessions=true}}
)
SELECT scenario, area_id, calendar_year, bev_kwh_pp + phev_kwh_pp AS kwh_pp, bev_sessions + phev_sessions AS sessions
FROM cases
WHERE area_id IS NOT NULL
