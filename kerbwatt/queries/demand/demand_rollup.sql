-- uses: charging_demand_forecast
WITH placed AS (
    SELECT f.*, unnest(['municipality', 'county', 'country']) AS geo_level,
        unnest([area_id[:4], county, NULL]) AS geo_id
    FROM charging_demand_forecast f LEFT JOIN municipalities ON municipality_id = area_id[:4]
)
SELECT geo_level, geo_id, calendar_year, count(*) AS areas,
    sum(vehicles)::BIGINT AS vehicles, sum(vehicles_pp)::BIGINT AS vehicles_pp,
    sum(bev)::BIGINT AS bev, sum(bev_pp)::BIGINT AS bev_pp, sum(phev)::BIGINT AS phev, sum(phev_pp)::BIGINT AS phev_pp,
    sum(bev_kwh_pp)::BIGINT AS bev_kwh_pp, sum(phev_kwh_pp)::BIGINT AS phev_kwh_pp,
    sum(ev_sessions)::BIGINT AS ev_sessions
FROM placed
GROUP BY ALL
