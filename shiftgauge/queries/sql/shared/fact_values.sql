UNPIVOT (
    SELECT * REPLACE (items_handled::DECIMAL(14, 2) AS items_handled) FROM facts
)
ON items_handled, resolution_rate, csat_score, aht_seconds, first_call_resolution,
    concurrent_chats_avg, avg_response_hours, sla_compliance, avg_days_to_close, reopen_rate
INTO NAME kpi_name VALUE kpi_value
