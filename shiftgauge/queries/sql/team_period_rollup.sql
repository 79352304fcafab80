SELECT
    team_id,
    period_type,
    date_trunc(period_type, full_date)::DATE AS period_start,
    count(*) AS fact_rows,
    count(DISTINCT agent_id) AS active_agents,
    sum(items_handled)::BIGINT AS total_items,
    avg(csat_score) AS avg_csat,
    avg(resolution_rate) AS avg_resolution_rate,
    avg(aht_seconds) AS avg_aht,
    avg(sla_compliance) AS avg_sla_compliance
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period_type FROM dated_facts)
GROUP BY ALL
