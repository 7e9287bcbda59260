-- uses: household_vehicles, public_parking_probability
WITH outlets AS (
    SELECT x_m, y_m, year(make_timestamp(epoch_us(updated_at))) AS opened FROM outlet_records
    QUALIFY row_number() OVER (PARTITION BY outlet_id, updated_at ORDER BY record_id DESC) = 1 AND in_service = 1
), cars AS (
    SELECT v.area_id, if(p_public > 0, 'public', 'private') AS parking, year(first_registered) AS registered,
        (powertrain IN ('BEV', 'PHEV'))::INT AS is_plugin,
        (
            SELECT min(opened) FROM outlets o
            WHERE opened <= 2023 AND sqrt((o.x_m - r.x_m) ** 2 + (o.y_m - r.y_m) ** 2) <= 400
        ) AS opened
    FROM household_vehicles v JOIN public_parking_probability USING (vehicle_id)
    JOIN residence r ON person_id = owner_id
    WHERE vehicle_class = 'PB' AND x_m + y_m IS NOT NULL AND registered BETWEEN 2012 AND 2023
), cells AS (
    SELECT parking, area_id, registered, opened, count(*) AS n, avg(is_plugin) AS share FROM cars GROUP BY ALL
), periods(period, earliest, latest) AS (
    VALUES ('year_before', -1, -1), ('opening_year', 0, 0), ('first_year_after', 1, 1), ('second_year_after', 2, 2),
        ('later_years', 3, 9999), ('all_years_after', 1, 9999)
), compared AS (
    SELECT parking, period, area_id, t.n, registered - t.opened <= -2 AS is_baseline,
        t.n * c.n / (t.n + c.n) AS weight, t.share - c.share AS difference
    FROM cells t JOIN cells c USING (parking, area_id, registered)
    JOIN periods ON registered - t.opened BETWEEN earliest AND latest OR registered - t.opened <= -2
    WHERE c.opened IS NULL
), centred AS (
    SELECT *, weight / sum(weight) OVER side AS part, sum(weight * difference) OVER side / sum(weight) OVER side AS mean
    FROM compared
    WINDOW side AS (PARTITION BY parking, period, is_baseline)
), per_area AS (
    SELECT parking, period, sum(if(is_baseline, 0, n)) AS n,
        max(mean) FILTER (NOT is_baseline) AS during, max(mean) FILTER (is_baseline) AS before,
        sum(if(is_baseline, -1, 1) * part * (difference - mean)) AS influence
    FROM centred
    GROUP BY parking, period, area_id
)
SELECT parking, period, count(*) AS areas, sum(n)::BIGINT AS cars, max(during) AS gap, max(before) AS baseline_gap,
    gap - baseline_gap AS effect,
    if(effect IS NULL, NULL, sqrt(sum(influence ** 2) * count(*) / nullif(count(*) - 1, 0))) AS std_error,
    effect - 1.96 * std_error AS effect_low, effect + 1.96 * std_error AS effect_high
FROM per_area
GROUP BY parking, period
