SELECT
    channel_name,
    full_date,
    count(metric_id) AS active_agents,
    coalesce(sum(items_handled), 0)::BIGINT AS total_items,
    avg(csat_score) AS avg_csat,
    avg(resolution_rate) AS avg_resolution_rate,
    avg(aht_seconds) AS avg_aht,
    avg(sla_compliance) AS avg_sla_compliance
FROM (SELECT *, unnest((SELECT list(channel_id) FROM dim_channels)) AS channel_id FROM dim_date)
JOIN dim_channels USING (channel_id)
LEFT JOIN facts USING (channel_id, date_id)
WHERE (SELECT max(full_date) FROM dated_facts) - full_date BETWEEN 0 AND 89
GROUP BY ALL
