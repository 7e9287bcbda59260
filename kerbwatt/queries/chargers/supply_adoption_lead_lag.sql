-- uses: household_vehicles
WITH firsts AS (
    SELECT area_id, year(make_timestamp(epoch_us(updated_at))) AS y FROM outlet_records
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY updated_at, record_id DESC) = 1
), panel AS (
    SELECT area_id, y, count(*) FILTER (powertrain = 'BEV' AND year(first_registered) = y) AS bevs,
        (SELECT count(*) FROM firsts f WHERE f.area_id = v.area_id AND f.y = years.y) AS outlets
    FROM household_vehicles v, generate_series(2016, 2023) years(y)
    WHERE area_id IS NOT NULL
    GROUP BY area_id, y
), paired AS (
    SELECT b.y - a.y AS lag_years, a.bevs, b.outlets FROM panel a JOIN panel b USING (area_id)
)
SELECT lag_years::INT AS lag_years, count(bevs) AS pairs,
    if(count(DISTINCT bevs) > 1 AND count(DISTINCT outlets) > 1, corr(bevs, outlets), NULL) AS correlation
FROM generate_series(-2, 2) lags(lag_years) LEFT JOIN paired USING (lag_years)
GROUP BY ALL
