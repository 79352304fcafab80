FROM (
    VALUES
        (1, 'items_handled', 'total_items_handled', -2147483648, 2147483647, true),
        (2, 'resolution_rate', 'avg_resolution_rate', -999.99, 999.99, true),
        (3, 'csat_score', 'avg_csat', -9.99, 9.99, true),
        (4, 'aht_seconds', 'avg_aht', -2147483648, 2147483647, true),
        (5, 'first_call_resolution', 'avg_fcr', -999.99, 999.99, false),
        (6, 'concurrent_chats_avg', 'avg_concurrent_chats', -99.99, 99.99, false),
        (7, 'avg_response_hours', 'avg_response_hours', -9999.99, 9999.99, false),
        (8, 'sla_compliance', 'avg_sla_compliance', -999.99, 999.99, true),
        (9, 'avg_days_to_close', 'avg_days_to_close', -9999.99, 9999.99, false),
        (10, 'reopen_rate', 'avg_reopen_rate', -999.99, 999.99, false)
) AS kpi (kpi_position, fact_kpi, team_kpi, least_value, greatest_value, is_forecast)
