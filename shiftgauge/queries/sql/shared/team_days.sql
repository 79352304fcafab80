-- Means are rounded in whole hundredths, halves away from zero.
WITH sums AS (
    SELECT team_id, date_id, kpi_name, sum((kpi_value * 100)::BIGINT) AS total, count(*) AS n
    FROM fact_values
    GROUP BY ALL
),
means AS (
    SELECT *, (sign(total) * ((2 * abs(total) + n) // (2 * n)))::BIGINT * 0.01 AS mean FROM sums
)
SELECT
    team_id,
    date_id,
    (max(total) FILTER (kpi_name = 'items_handled') // 100)::BIGINT AS total_items_handled,
    max(mean) FILTER (kpi_name = 'aht_seconds')::DECIMAL(12, 2) AS avg_aht,
    max(mean) FILTER (kpi_name = 'csat_score')::DECIMAL(3, 2) AS avg_csat,
    max(mean) FILTER (kpi_name = 'resolution_rate')::DECIMAL(5, 2) AS avg_resolution_rate,
    max(mean) FILTER (kpi_name = 'first_call_resolution')::DECIMAL(5, 2) AS avg_fcr,
    max(mean) FILTER (kpi_name = 'concurrent_chats_avg')::DECIMAL(4, 2) AS avg_concurrent_chats,
    max(mean) FILTER (kpi_name = 'avg_response_hours')::DECIMAL(6, 2) AS avg_response_hours,
    max(mean) FILTER (kpi_name = 'sla_compliance')::DECIMAL(5, 2) AS avg_sla_compliance,
    max(mean) FILTER (kpi_name = 'avg_days_to_close')::DECIMAL(6, 2) AS avg_days_to_close,
    max(mean) FILTER (kpi_name = 'reopen_rate')::DECIMAL(5, 2) AS avg_reopen_rate
FROM means
GROUP BY ALL
