SELECT full_date AS run_date FROM dim_date
EXCEPT
SELECT run_date
FROM run_log
WHERE job_name = 'daily_load'
GROUP BY run_date
HAVING last(status ORDER BY logged_at, log_id) = 'Success'
