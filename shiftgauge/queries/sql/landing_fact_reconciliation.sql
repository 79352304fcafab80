WITH landed AS (
    SELECT * EXCLUDE (row_id, file_path, landed_at, folder, file_date, is_valid) FROM winning_rows
),
differences AS (
    SELECT agent_id, date_id, column_name, number
    FROM landed
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (agent_id, date_id))))
    EXCEPT
    SELECT agent_id, date_id, column_name, number
    FROM facts
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (agent_id, date_id))))
),
changes AS (
    SELECT
        agent_id,
        date_id,
        string_agg(column_name, ',' ORDER BY kpi_position NULLS FIRST, column_name DESC) AS names
    FROM differences
    LEFT JOIN kpis ON fact_kpi = column_name
    GROUP BY ALL
)
SELECT
    agent_id,
    date_id,
    row_id,
    if(metric_id IS NULL, 'new', 'changed') AS change_type,
    if(metric_id IS NULL, NULL, names) AS changed_columns,
    winning_rows.items_handled::BIGINT - coalesce(facts.items_handled, 0) AS items_delta
FROM changes
JOIN winning_rows USING (agent_id, date_id)
LEFT JOIN facts USING (agent_id, date_id)
