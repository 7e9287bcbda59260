-- uses: adoption_forecast
WITH flagged AS (
    SELECT *, bev_share < -1e-9 OR phev_share < -1e-9 AS negative, bev_share + phev_share > 1.000000001 AS overfull
    FROM adoption_forecast
)
SELECT area_id[:4] AS municipality_id, calendar_year, count(*) AS cohorts,
    count(*) FILTER (negative) AS negative_cohorts, count(*) FILTER (overfull) AS overfull_cohorts,
    coalesce(sum(total) FILTER (negative OR overfull), 0) AS affected_vehicles
FROM flagged
GROUP BY ALL
