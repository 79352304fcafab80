SELECT
    date_trunc('hour', event_ts) AS hour_start,
    count(*) AS delivery_count,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT event_id) FILTER (delay > 3600) AS late_count,
    count(DISTINCT event_id) FILTER (delay < 0) AS early_count,
    max(delay) AS max_delay_secs
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS delay FROM metric_events)
WHERE event_ts IS NOT NULL
GROUP BY ALL
