-- uses: classified_vehicles
WITH cars AS (
    SELECT area_id, model_year, target, (powertrain = target)::INT AS hit,
        avg(hit) OVER (PARTITION BY model_year, target) AS share
    FROM classified_vehicles JOIN residence ON person_id = owner_id, unnest(['BEV', 'PHEV']) targets(target)
    WHERE status = 2 AND vehicle_class = 'PB' AND area_id IS NOT NULL AND model_year <= 2023
), ratios AS (
    SELECT area_id, target, sum(hit) / nullif(sum(share), 0) AS ratio FROM cars WHERE model_year <= 2021 GROUP BY ALL
), misses AS (
    SELECT model_year, target, count(*) AS n, sum(hit) AS hits, abs(sum(share - hit)) AS national,
        abs(sum(least(1, coalesce(ratio, 1) * share) - hit)) AS scaled
    FROM cars LEFT JOIN ratios USING (area_id, target)
    WHERE model_year > 2021
    GROUP BY area_id, model_year, target
)
SELECT model_year, target AS powertrain, count(*) AS areas, sum(n)::BIGINT AS cars, sum(hits)::BIGINT AS observed,
    sum(national) / nullif(observed, 0) AS national_error, sum(scaled) / nullif(observed, 0) AS local_error
FROM misses
GROUP BY model_year, target
