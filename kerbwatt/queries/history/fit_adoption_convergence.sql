-- uses: yearly_homes, yearly_cars
WITH placed AS (
    SELECT *, avg(is_plugin) OVER (PARTITION BY register_year, model_year) AS share
    FROM yearly_cars JOIN yearly_homes USING (person_id, register_year)
    WHERE area_id IS NOT NULL AND model_year IS NOT NULL
), deviations AS (
    SELECT area_id, register_year, sum(share) AS expected, round(sum(is_plugin) / expected - 1, 12) AS deviation
    FROM placed
    GROUP BY area_id, register_year
    HAVING expected > 0
)
SELECT a.register_year AS from_year, b.register_year AS to_year, count(*) AS areas,
    sum(a.expected * a.deviation * b.deviation) / nullif(sum(a.expected * a.deviation ** 2), 0) AS persistence,
    (2050 - to_year) / (2050 - from_year) AS assumed_persistence
FROM deviations a JOIN deviations b ON a.area_id = b.area_id AND a.register_year < b.register_year
GROUP BY from_year, to_year
