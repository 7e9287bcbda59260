-- uses: benefit_recipient_counts, benefit_car_mix
SELECT area_id, recipients, recipients * bev_share AS bev_quota, recipients * phev_share AS phev_quota,
    recipients * other_share AS other_quota
FROM benefit_recipient_counts JOIN benefit_car_mix USING (area_id)
