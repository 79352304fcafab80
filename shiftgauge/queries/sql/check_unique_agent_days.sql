SELECT
    agent_id,
    date_id,
    count(*) AS row_count,
    count(DISTINCT file_path) AS file_count,
    count(DISTINCT (
        team_id, channel_id, items_handled, resolution_rate, csat_score, aht_seconds,
        first_call_resolution, concurrent_chats_avg, avg_response_hours, sla_compliance,
        avg_days_to_close, reopen_rate
    )) AS version_count,
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id
FROM landing_rows
WHERE agent_id IS NOT NULL AND date_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
