WITH records AS (
    SELECT
        'landing_rows' AS source_table,
        landed_at::DATE AS arrival_date,
        if(file_date IS NULL, 'bad_path', fault) AS reason
    FROM located_rows
    JOIN checked_records ON feed = 'file' AND record_id = row_id
    UNION ALL
    SELECT 'metric_events', checked_events.received_at::DATE, reason
    FROM checked_events
    JOIN metric_events USING (event_id)
)
SELECT
    source_table,
    arrival_date,
    reason,
    count(*) AS refused_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_table, arrival_date) AS refused_share
FROM records
GROUP BY source_table, arrival_date, reason
QUALIFY reason IS NOT NULL
