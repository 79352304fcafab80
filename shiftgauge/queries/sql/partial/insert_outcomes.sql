-- What an insert-only load does with each landed row.
SELECT
    row_id,
    agent_id,
    date_id,
    CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN metric_id IS NOT NULL THEN 'exists'
        WHEN row_id > min(row_id) OVER (PARTITION BY agent_id, date_id, is_valid) THEN 'repeat'
        ELSE 'inserted'
    END AS outcome
FROM checked_rows
LEFT JOIN fact_daily_metrics USING (agent_id, date_id)
