-- uses: uncovered_public_demand
SELECT area_id[:4] AS municipality_id,
    (row_number() OVER (PARTITION BY municipality_id ORDER BY round(kwh_uncovered, 3) DESC, area_id))::INT AS area_rank,
    area_id, kwh_uncovered, kwh_uncovered / sum(kwh_uncovered) OVER (PARTITION BY municipality_id) AS municipal_share
FROM uncovered_public_demand
WHERE round(kwh_uncovered, 3) > 0
QUALIFY area_rank <= 5
