WITH records AS (
    SELECT 'fact_daily_metrics' AS origin, agent_id, team_id, date_id FROM fact_daily_metrics
    UNION ALL SELECT 'landing_rows', agent_id, team_id, date_id FROM landing_rows
    UNION ALL SELECT 'metric_events', agent_id, team_id, date_id FROM metric_events
)
SELECT
    source_table,
    count(origin) AS row_count,
    count(DISTINCT agent_id) AS agent_count,
    count(DISTINCT team_id) AS team_count,
    count(DISTINCT date_id) AS date_count,
    count(DISTINCT agent_id || '/' || date_id) AS agent_day_count
FROM (SELECT unnest(['fact_daily_metrics', 'landing_rows', 'metric_events']) AS source_table)
LEFT JOIN records ON origin = source_table
GROUP BY ALL
