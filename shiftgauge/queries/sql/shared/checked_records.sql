-- Every record of both feeds, typed, with the first fault of its ids or cells.
WITH ids AS (
    SELECT 'file' AS feed, row_id AS record_id, agent_id, team_id, channel_id, date_id
    FROM landing_rows
    UNION
    SELECT 'event', event_id, agent_id, team_id, channel_id, date_id FROM metric_events
)
SELECT
    ids.*,
    max(cell_value) FILTER (kpi_position = 1)::INT AS items_handled,
    max(cell_value) FILTER (kpi_position = 2)::DECIMAL(5, 2) AS resolution_rate,
    max(cell_value) FILTER (kpi_position = 3)::DECIMAL(3, 2) AS csat_score,
    max(cell_value) FILTER (kpi_position = 4)::INT AS aht_seconds,
    max(cell_value) FILTER (kpi_position = 5)::DECIMAL(5, 2) AS first_call_resolution,
    max(cell_value) FILTER (kpi_position = 6)::DECIMAL(4, 2) AS concurrent_chats_avg,
    max(cell_value) FILTER (kpi_position = 7)::DECIMAL(6, 2) AS avg_response_hours,
    max(cell_value) FILTER (kpi_position = 8)::DECIMAL(5, 2) AS sla_compliance,
    max(cell_value) FILTER (kpi_position = 9)::DECIMAL(6, 2) AS avg_days_to_close,
    max(cell_value) FILTER (kpi_position = 10)::DECIMAL(5, 2) AS reopen_rate,
    CASE
        WHEN agent_id IS NULL OR team_id IS NULL OR channel_id IS NULL OR date_id IS NULL
            THEN 'missing_id'
        WHEN agent_id NOT IN (SELECT agent_id FROM dim_agents)
            OR team_id NOT IN (SELECT team_id FROM dim_teams)
            OR channel_id NOT IN (SELECT channel_id FROM dim_channels)
            OR date_id NOT IN (SELECT date_id FROM dim_date)
            THEN 'unknown_id'
        WHEN bool_or(cell_value IS NULL AND NOT is_missing) THEN 'bad_value'
        WHEN bool_or(is_missing AND kpi_position <= 3) THEN 'missing_value'
    END AS fault
FROM ids
JOIN cells USING (feed, record_id)
GROUP BY ids.feed, ids.record_id, agent_id, team_id, channel_id, date_id
