-- uses: aggregate_demand, climate_multipliers
SELECT area_id, calendar_year, (bev_kwh_pp + phev_kwh_pp) / 365 AS mean_kwh_per_day,
    mean_kwh_per_day * january_multiplier / annual_multiplier AS january_kwh_per_day,
    mean_kwh_per_day * july_multiplier / annual_multiplier AS july_kwh_per_day
FROM aggregate_demand LEFT JOIN climate_multipliers ON municipality_id = area_id[:4]
WHERE area_id IS NOT NULL
