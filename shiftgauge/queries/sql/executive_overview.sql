SELECT
    coalesce(full_date::VARCHAR, 'all') AS period,
    count(*) AS fact_rows,
    count(DISTINCT agent_id) AS active_agents,
    count(DISTINCT team_id) AS active_teams,
    sum(items_handled)::BIGINT AS total_items,
    avg(csat_score) AS avg_csat,
    avg(resolution_rate) AS avg_resolution_rate,
    avg(aht_seconds) AS avg_aht,
    avg(sla_compliance) AS avg_sla_compliance
FROM dated_facts
GROUP BY ROLLUP (full_date)
