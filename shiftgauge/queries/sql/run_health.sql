SELECT
    job_name,
    run_date,
    count(*) AS attempt_count,
    count(*) FILTER (status = 'Failed') AS failed_count,
    sum(duration_secs)::BIGINT AS total_duration_secs,
    last(status ORDER BY logged_at, log_id) AS last_status,
    last(rows_loaded ORDER BY logged_at, log_id) AS last_rows_loaded,
    last(error_message ORDER BY logged_at, log_id) AS last_error_message,
    max(logged_at) AS last_logged_at
FROM run_log
GROUP BY ALL
