-- The facts after an upsert of all landed rows. The ids of inserted facts are left null.
SELECT *, 'kept' AS upsert_action
FROM fact_daily_metrics ANTI JOIN winning_rows USING (agent_id, date_id)
UNION ALL BY NAME
SELECT
    metric_id,
    winning_rows.* EXCLUDE (row_id, file_path, landed_at, folder, file_date, is_valid),
    if(metric_id IS NULL, 'inserted', 'updated') AS upsert_action
FROM winning_rows
LEFT JOIN fact_daily_metrics USING (agent_id, date_id)
