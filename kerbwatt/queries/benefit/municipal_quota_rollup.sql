-- uses: benefit_quotas
SELECT area_id[:4] AS municipality_id, count(*) AS areas, sum(bev_quota) AS bev_quota,
    sum(phev_quota) AS phev_quota, sum(other_quota) AS other_quota
FROM benefit_quotas
GROUP BY ALL
