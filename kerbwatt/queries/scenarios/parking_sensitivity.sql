WITH cases AS (
    SELECT 80 AS spaces_percent, * FROM {{aggregate_demand spaces_factor=0.8}}
    UNION ALL SELECT 100, * FROM {{aggregate_demand spaces_factor=1}}
    UNION ALL SELECT 120, * FROM {{aggregate_demand spaces_factor=1.2}}
)
SELECT spaces_percent, area_id[:4] AS municipality_id, calendar_year, sum(bev_pp) AS bev_pp, sum(phev_pp) AS phev_pp,
    sum(bev_kwh_pp) AS bev_kwh_pp, sum(phev_kwh_pp) AS phev_kwh_pp,
    sum(bev_sessions) AS bev_sessions, sum(phev_sessions) AS phev_sessions
FROM cases
WHERE area_id IS NOT NULL
GROUP BY ALL
