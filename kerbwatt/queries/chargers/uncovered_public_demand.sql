-- uses: public_energy, charger_walk_coverage
SELECT e.area_id, coalesce(sum(p_public), 0) AS parked_public,
    coalesce(sum(p_public) FILTER (covered = 0), 0) AS parked_uncovered,
    coalesce(sum(energy), 0) AS kwh_pp, coalesce(sum(energy) FILTER (covered = 0), 0) AS kwh_uncovered
FROM public_energy e JOIN charger_walk_coverage ON person_id = driver_id
WHERE calendar_year = 2035 AND e.area_id IS NOT NULL
GROUP BY ALL
