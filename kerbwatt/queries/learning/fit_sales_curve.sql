-- uses: household_fleet
WITH RECURSIVE cars AS MATERIALIZED (
    SELECT area_id[:4] AS municipality_id, model_year, unnest(['BEV', 'PLUGIN']) AS target,
        unnest([powertrain = 'BEV', powertrain IN ('BEV', 'PHEV')]) AS hit
    FROM household_fleet
    WHERE vehicle_class = 'PB' AND area_id IS NOT NULL AND model_year BETWEEN 2010 AND 2023
), search AS (
    SELECT municipality_id, target, count(*) AS n, count(*) FILTER (hit) AS hits, 2020::DOUBLE AS guess,
        100::DOUBLE AS step
    FROM cars
    GROUP BY municipality_id, target
    UNION ALL
    SELECT municipality_id, target, n, hits,
        guess + if(sum(1 / (1 + exp((guess - model_year) / 2.5))) > hits, step, -step), step / 2
    FROM search JOIN cars USING (municipality_id, target)
    WHERE step > 1e-10
    GROUP BY municipality_id, target, n, hits, guess, step
)
SELECT municipality_id, target, n, hits, if(hits IN (0, n), NULL, guess) AS midpoint FROM search WHERE step <= 1e-10
