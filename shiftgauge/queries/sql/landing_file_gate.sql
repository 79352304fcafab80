SELECT *, invalid_rows = 0 AND repeated_keys = 0 AS accepted
FROM (
    SELECT
        file_path,
        count(*) AS row_count,
        count(*) FILTER (NOT is_valid) AS invalid_rows,
        count(*) FILTER (is_valid AND occurrence = 2) AS repeated_keys
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY file_path, agent_id, date_id, is_valid) AS occurrence
        FROM checked_rows
    )
    GROUP BY ALL
)
