-- uses: charger_walk_coverage, dwellings
WITH RECURSIVE homes AS MATERIALIZED (
    SELECT r.area_id[:4] AS municipality_id, x_m, y_m, count(*) AS residents
    FROM residence r JOIN charger_walk_coverage USING (person_id) JOIN dwellings USING (person_id)
    WHERE covered = 0 AND r.area_id IS NOT NULL AND dwelling_type LIKE 'FLER%'
    GROUP BY ALL
), plan AS (
    SELECT DISTINCT municipality_id, []::STRUCT(loss BIGINT, x DOUBLE, y DOUBLE)[] AS picks FROM homes
    UNION ALL (
        WITH waiting AS (
            SELECT * FROM plan JOIN homes USING (municipality_id)
            WHERE len(picks) < 5 AND len([p FOR p IN picks IF sqrt((p.x - x_m) ** 2 + (p.y - y_m) ** 2) <= 400]) = 0
        ), scores AS (
            SELECT municipality_id, a.picks, a.x_m, a.y_m, sum(b.residents)::BIGINT AS score
            FROM waiting a JOIN waiting b USING (municipality_id)
            WHERE sqrt((a.x_m - b.x_m) ** 2 + (a.y_m - b.y_m) ** 2) <= 400
            GROUP BY ALL
        )
        SELECT municipality_id, list_append(picks, min({'loss': -score, 'x': x_m, 'y': y_m}))
        FROM scores
        GROUP BY municipality_id, picks
    )
)
SELECT municipality_id, len(picks)::INT AS round_no, picks[-1].x AS x_m, picks[-1].y AS y_m,
    -picks[-1].loss AS newly_covered
FROM plan
WHERE len(picks) > 0
