WITH cases AS (
    SELECT -2 AS shift_years, * FROM {{aggregate_demand sales_shift=-2}}
    UNION ALL SELECT 0, * FROM {{aggregate_demand sales_shift=0}}
    UNION ALL SELECT 2, * FROM {{aggregate_demand sales_shift=2}}
    UNION ALL SELECT 5, * FROM {{aggregate_demand sales_shift=5}}
)
SELECT shift_years, area_id[:4] AS municipality_id, calendar_year, sum(bev_pp) AS bev_pp, sum(phev_pp) AS phev_pp,
    sum(bev_kwh_pp) AS bev_kwh_pp, sum(phev_kwh_pp) AS phev_kwh_pp,
    sum(bev_sessions) AS bev_sessions, sum(phev_sessions) AS phev_sessions
FROM cases
WHERE area_id IS NOT NULL
GROUP BY ALL
