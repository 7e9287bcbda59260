-- uses: standardized_adoption_ratio, leased_fleet_mix
WITH scaled AS (
    SELECT *, bev_ratio * leased_bev_share AS b, phev_ratio * leased_phev_share AS h
    FROM standardized_adoption_ratio, leased_fleet_mix
)
SELECT area_id, leased_bev_share, leased_phev_share,
    least(1, b) AS bev_share, least(1 - b, h) AS phev_share, greatest(0, 1 - b - h) AS other_share
FROM scaled
