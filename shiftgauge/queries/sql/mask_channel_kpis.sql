WITH masked AS (
    SELECT facts.* REPLACE (
        if(channel_name IN ('Call', 'Chat'), aht_seconds, NULL) AS aht_seconds,
        if(channel_name = 'Call', first_call_resolution, NULL) AS first_call_resolution,
        if(channel_name = 'Chat', concurrent_chats_avg, NULL) AS concurrent_chats_avg,
        if(channel_name = 'Email', avg_response_hours, NULL) AS avg_response_hours,
        if(channel_name IN ('Email', 'Issue Resolution'), sla_compliance, NULL) AS sla_compliance,
        if(channel_name = 'Issue Resolution', avg_days_to_close, NULL) AS avg_days_to_close,
        if(channel_name = 'Issue Resolution', reopen_rate, NULL) AS reopen_rate
    )
    FROM facts
    JOIN dim_channels USING (channel_id)
),
before AS (SELECT metric_id, list_count([*COLUMNS(*)]) AS filled FROM facts),
after AS (SELECT metric_id, list_count([*COLUMNS(*)]) AS filled FROM masked)
SELECT masked.*, (before.filled - after.filled)::INT AS masked_count
FROM masked
JOIN before USING (metric_id)
JOIN after USING (metric_id)
