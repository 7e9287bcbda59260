SELECT municipality_id, p.calendar_year, p.population, p.population / nullif(base.population, 0) AS pop_index
FROM population p JOIN (FROM population WHERE calendar_year = 2022) base USING (municipality_id)
