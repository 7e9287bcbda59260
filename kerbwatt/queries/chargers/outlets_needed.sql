-- uses: charging_supply_gap
WITH needs AS (
    SELECT area_id, calendar_year, kwh_per_day, outlets, total_kw,
        if(kwh_per_day < 0, 0, kwh_per_day) / (24 * 0.25) AS kw_needed,
        ceil(round(if(kw_needed < total_kw, 0, kw_needed - total_kw) / 11, 9))::BIGINT AS more_outlets
    FROM charging_supply_gap
), built AS (
    SELECT now.area_id, now.calendar_year, coalesce(max(past.more_outlets), 0) AS added
    FROM needs now LEFT JOIN needs past ON past.area_id = now.area_id AND past.calendar_year < now.calendar_year
    GROUP BY ALL
)
SELECT needs.*, if(more_outlets < added, 0, more_outlets - added) AS outlets_to_add
FROM needs JOIN built USING (area_id, calendar_year)
