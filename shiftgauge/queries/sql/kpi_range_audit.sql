SELECT
    metric_id,
    kpi_name,
    agent_id,
    date_id,
    kpi_value::DECIMAL(12, 2) AS kpi_value,
    CASE
        WHEN kpi_value < 0 OR (kpi_name = 'csat_score' AND kpi_value < 1) THEN 'too_low'
        WHEN kpi_name = 'csat_score' AND kpi_value > 5 THEN 'too_high'
        WHEN kpi_value > 1 AND kpi_name IN (
            'resolution_rate', 'first_call_resolution', 'sla_compliance', 'reopen_rate'
        ) THEN 'too_high'
    END AS problem
FROM fact_values
WHERE problem IS NOT NULL
