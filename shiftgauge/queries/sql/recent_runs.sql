SELECT *, row_number() OVER (ORDER BY logged_at DESC, log_id DESC)::INT AS recency
FROM run_log
QUALIFY recency <= 20
