-- with loaded_rows: FROM checked_rows WHERE file_date IN (FROM pending_dates)
WITH landed AS (
    SELECT
        file_date AS run_date,
        count(*) AS landed_rows,
        count(*) FILTER (NOT is_valid) AS rejected_rows
    FROM loaded_rows
    GROUP BY ALL
),
loaded AS (
    SELECT full_date AS run_date, count(DISTINCT team_id) AS teams, sum(items_handled) AS items
    FROM upserted_facts
    JOIN dim_date USING (date_id)
    WHERE full_date IN (SELECT run_date FROM landed)
    GROUP BY ALL
)
SELECT
    run_date,
    CASE WHEN landed.landed_rows IS NULL THEN 'Skipped' ELSE 'Success' END AS status,
    coalesce(landed.landed_rows, 0) AS landed_rows,
    coalesce(landed.rejected_rows, 0) AS rejected_rows,
    coalesce(teams, 0) AS rows_loaded,
    coalesce(items, 0)::BIGINT AS total_items
FROM pending_dates
LEFT JOIN landed USING (run_date)
LEFT JOIN loaded USING (run_date)
