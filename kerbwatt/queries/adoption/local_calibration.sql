-- uses: area_fleet_counts, sales_share_curve
SELECT area_id, vehicle_class,
    sum(n_bev)::BIGINT AS bev_observed, sum(n * bev_share) AS bev_expected,
    coalesce(bev_observed / nullif(bev_expected, 0), 1) AS bev_ratio,
    sum(n_phev)::BIGINT AS phev_observed, sum(n * phev_share) AS phev_expected,
    coalesce(phev_observed / nullif(phev_expected, 0), 1) AS phev_ratio
FROM area_fleet_counts JOIN sales_share_curve USING (model_year)
GROUP BY area_id, vehicle_class
