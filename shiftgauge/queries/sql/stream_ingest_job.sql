SELECT * EXCLUDE (metric_id)
FROM fact_daily_metrics ANTI JOIN winning_events USING (agent_id, date_id)
UNION ALL BY NAME
SELECT * EXCLUDE (event_ts, received_at, payload, reason) FROM winning_events
