WITH keyed(table_name, key_id, key_detail, content) AS (
    SELECT 'vehicles', vehicle_id, NULL::INT, t::VARCHAR FROM vehicles t
    UNION ALL SELECT 'persons', person_id, register_year, t::VARCHAR FROM persons t
    UNION ALL SELECT 'residence', person_id, NULL, t::VARCHAR FROM residence t
    UNION ALL SELECT 'income', person_id, NULL, t::VARCHAR FROM income t
    UNION ALL SELECT 'housing', person_id, NULL, t::VARCHAR FROM housing t
    UNION ALL SELECT 'outlet_records', record_id, NULL, t::VARCHAR FROM outlet_records t
    UNION ALL SELECT 'traversals', agent_id, step_no, t::VARCHAR FROM traversals t
)
SELECT table_name, key_id, key_detail, count(*) AS row_count, count(DISTINCT content) AS variants
FROM keyed
GROUP BY ALL
HAVING row_count > 1
