WITH records AS (
    SELECT
        'landing_rows' AS source_table, row_id AS record_id,
        agent_id, team_id, channel_id, date_id
    FROM landing_rows
    UNION
    SELECT 'metric_events', event_id, agent_id, team_id, channel_id, date_id FROM metric_events
    UNION
    SELECT 'agent_intake', intake_id, NULL, team_id, NULL, NULL FROM agent_intake
),
known AS (
    SELECT 'agent_id' AS column_name, agent_id AS id FROM dim_agents
    UNION ALL SELECT 'team_id', team_id FROM dim_teams
    UNION ALL SELECT 'channel_id', channel_id FROM dim_channels
    UNION ALL SELECT 'date_id', date_id FROM dim_date
)
SELECT source_table, record_id, column_name, id AS unknown_id
FROM records
UNPIVOT (id FOR column_name IN (agent_id, team_id, channel_id, date_id))
ANTI JOIN known USING (column_name, id)
