-- uses: benefit_quotas
WITH drawn AS (
    SELECT *,
        row_number() OVER (PARTITION BY area_id ORDER BY md5('$seed:person:' || person_id), person_id) AS draw_rank
    FROM income JOIN residence USING (person_id) JOIN benefit_quotas USING (area_id)
    WHERE car_benefit > 0
), assigned AS (
    SELECT *,
        if(draw_rank < round(bev_quota, 9), 'BEV', if(draw_rank < round(bev_quota + phev_quota, 9), 'PHEV', 'OTHER'))
            AS stratum
    FROM drawn
)
SELECT person_id, area_id[:4] AS municipality_id, area_id, car_benefit, draw_rank, stratum,
    row_number() OVER (PARTITION BY stratum ORDER BY car_benefit, person_id) AS match_rank
FROM assigned
