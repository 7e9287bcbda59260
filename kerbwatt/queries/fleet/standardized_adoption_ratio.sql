-- uses: area_cohort_counts, model_year_mix
SELECT area_id, sum(c.n)::BIGINT AS n,
    sum(n_bev)::BIGINT AS bev_observed, sum(c.n * bev_share) AS bev_expected,
    coalesce(bev_observed / nullif(bev_expected, 0), 1) AS bev_ratio,
    sum(n_phev)::BIGINT AS phev_observed, sum(c.n * phev_share) AS phev_expected,
    coalesce(phev_observed / nullif(phev_expected, 0), 1) AS phev_ratio
FROM area_cohort_counts c JOIN model_year_mix USING (model_year)
WHERE vehicle_class = 'PB'
GROUP BY area_id
