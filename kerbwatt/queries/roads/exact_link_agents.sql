-- The true counts that approx_link_agents estimates.
SELECT link_id, count(DISTINCT agent_id) AS agents, count(DISTINCT agent_id) FILTER (is_mud = 1) AS mud_agents
FROM traversals
GROUP BY link_id
