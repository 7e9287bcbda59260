WITH cases AS (
    SELECT * FROM {{aggregate_demand seed=42}}
    UNION ALL SELECT * FROM {{aggregate_demand seed=43}}
    UNION ALL SELECT * FROM {{aggregate_demand seed=44}}
    UNION ALL SELECT * FROM {{aggregate_demand seed=45}}
    UNION ALL SELECT * FROM {{aggregate_demand seed=46}}
)
SELECT area_id, count(kwh) AS draws, avg(kwh) AS mean_kwh_pp, min(kwh) AS min_kwh_pp, max(kwh) AS max_kwh_pp
FROM (SELECT area_id, bev_kwh_pp + phev_kwh_pp AS kwh FROM cases WHERE calendar_year = 2035 AND area_id IS NOT NULL)
GROUP BY area_id
