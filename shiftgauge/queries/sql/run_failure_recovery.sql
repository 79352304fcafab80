SELECT DISTINCT ON (failure.log_id)
    failure.log_id,
    failure.job_name,
    failure.run_date,
    success.log_id AS recovery_log_id,
    date_diff('second', failure.logged_at, success.logged_at) AS recovery_secs
FROM run_log AS failure
LEFT JOIN run_log AS success
    ON success.status = 'Success'
    AND success.job_name = failure.job_name
    AND success.run_date = failure.run_date
    AND (success.logged_at, success.log_id) > (failure.logged_at, failure.log_id)
WHERE failure.status = 'Failed'
ORDER BY success.logged_at, success.log_id
