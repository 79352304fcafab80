FROM loaded_rows
WHERE is_valid
QUALIFY row_id = max(row_id) OVER (PARTITION BY agent_id, date_id)
