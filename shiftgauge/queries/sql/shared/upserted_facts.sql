FROM fact_daily_metrics ANTI JOIN winning_rows USING (agent_id, date_id)
UNION ALL BY NAME
FROM winning_rows
