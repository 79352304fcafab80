SELECT status, count(*) AS run_count, trunc(avg(duration_secs))::INT AS avg_duration_secs
FROM run_log
GROUP BY ALL
