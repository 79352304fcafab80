SELECT 'dim_service_lines' AS table_name, count(*) AS row_count FROM dim_service_lines
UNION ALL SELECT 'dim_channels', count(*) FROM dim_channels
UNION ALL SELECT 'dim_teams', count(*) FROM dim_teams
UNION ALL SELECT 'dim_agents', count(*) FROM dim_agents
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_daily_metrics', count(*) FROM fact_daily_metrics
UNION ALL SELECT 'run_log', count(*) FROM run_log
UNION ALL
SELECT
    unnest(['agg_team_daily', 'fact_kpi_anomalies', 'fact_agent_risk', 'agg_team_predictions']), 0
