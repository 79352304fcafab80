SELECT log_id, problem, job_name, run_date, status
FROM (
    SELECT *, unnest([
        if(length(job_name) > 100, 'long_job_name', NULL),
        if(length(status) > 20, 'long_status', NULL),
        if(length(error_message) > 1000, 'long_error_message', NULL),
        if(status IN ('Success', 'Failed', 'Skipped'), NULL, 'unknown_status'),
        if(log_id > first_log_id, 'repeated_entry', NULL)
    ]) AS problem
    FROM (
        SELECT *, min(log_id) OVER (
            PARTITION BY
                run_date, job_name, status, rows_loaded, error_message, duration_secs, logged_at
        ) AS first_log_id
        FROM run_log
    )
)
WHERE problem IS NOT NULL
