SELECT
    service_line_id,
    service_line_name,
    count(metric_id) AS fact_rows,
    count(DISTINCT team_id) AS active_teams,
    count(DISTINCT agent_id) AS active_agents,
    coalesce(sum(items_handled), 0)::BIGINT AS total_items,
    total_items / (SELECT nullif(sum(items_handled), 0) FROM facts) AS item_share,
    avg(csat_score) AS avg_csat,
    avg(resolution_rate) AS avg_resolution_rate,
    avg(aht_seconds) AS avg_aht,
    avg(sla_compliance) AS avg_sla_compliance
FROM dim_service_lines
LEFT JOIN (FROM facts JOIN dim_teams USING (team_id)) USING (service_line_id)
GROUP BY service_line_id, service_line_name
