SELECT
    record_id AS row_id,
    fact_kpi AS column_name,
    CASE WHEN is_number THEN 'overflow' ELSE 'not_a_number' END AS problem,
    cell_text
FROM cells
WHERE feed = 'file' AND cell_value IS NULL AND NOT is_missing
