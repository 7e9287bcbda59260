-- uses: yearly_stations
SELECT area_id, calendar_year, count(*) AS stations, sum(outlets)::BIGINT AS outlets, sum(total_kw) AS total_kw
FROM yearly_stations
GROUP BY area_id, calendar_year
