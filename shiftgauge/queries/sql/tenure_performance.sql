SELECT
    channel_name,
    floor((full_date - hire_date) / 90)::INT AS tenure_band,
    count(*) AS fact_rows,
    count(DISTINCT agent_id) AS agent_count,
    avg(items_handled) AS avg_items,
    avg(csat_score) AS avg_csat,
    avg(resolution_rate) AS avg_resolution_rate,
    avg(risk_label) AS risk_share
FROM labelled_facts
JOIN dim_agents USING (agent_id)
JOIN dim_channels USING (channel_id)
GROUP BY ALL
