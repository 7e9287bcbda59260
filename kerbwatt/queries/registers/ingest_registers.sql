WITH variants AS (
    SELECT 'vehicles' AS table_name, copies,
        vehicle_class <> upper(trim(vehicle_class, ' ')) OR ev_label <> upper(trim(ev_label, ' ')) AS relabelled
    FROM (SELECT *, count(*) AS copies FROM vehicles GROUP BY ALL)
    UNION ALL
    SELECT 'housing', copies, dwelling_type <> upper(trim(dwelling_type, ' '))
    FROM (SELECT *, count(*) AS copies FROM housing GROUP BY ALL)
    UNION ALL SELECT 'persons', copies, false FROM (SELECT *, count(*) AS copies FROM persons GROUP BY ALL)
    UNION ALL SELECT 'residence', copies, false FROM (SELECT *, count(*) AS copies FROM residence GROUP BY ALL)
    UNION ALL SELECT 'income', copies, false FROM (SELECT *, count(*) AS copies FROM income GROUP BY ALL)
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read, count(copies) AS rows_written,
    rows_read - rows_written AS repeats_dropped, count(*) FILTER (relabelled) AS rows_relabelled
FROM unnest(['vehicles', 'persons', 'residence', 'income', 'housing']) registers(table_name)
LEFT JOIN variants USING (table_name)
GROUP BY table_name
