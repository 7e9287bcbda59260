-- uses: area_fleet_counts, station_summary
WITH observations AS (
    SELECT sum(n_bev) / sum(n) AS share,
        (SELECT coalesce(sum(outlets), 0) FROM station_summary s WHERE s.area_id = c.area_id) AS supply
    FROM area_fleet_counts c
    WHERE area_id IS NOT NULL
    GROUP BY area_id
)
SELECT count(*) AS areas,
    if(count(DISTINCT share) > 1 AND count(DISTINCT supply) > 1, corr(share, supply), NULL) AS correlation
FROM observations
