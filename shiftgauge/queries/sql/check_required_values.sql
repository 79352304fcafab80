SELECT row_id, column_name, file_path
FROM landing_rows
UNPIVOT INCLUDE NULLS (id FOR column_name IN (agent_id, team_id, channel_id, date_id))
WHERE id IS NULL
UNION ALL
SELECT row_id, fact_kpi, file_path
FROM landing_rows
JOIN cells ON feed = 'file' AND record_id = row_id
WHERE is_missing AND kpi_position <= 3
