SELECT
    team_id,
    kpi_name,
    count(kpi_value) AS point_count,
    min(full_date) FILTER (kpi_value IS NOT NULL) AS first_date,
    max(full_date) FILTER (kpi_value IS NOT NULL) AS last_date,
    ((SELECT max(full_date) FROM dated_facts) - last_date)::INT AS days_behind,
    median(kpi_value::DOUBLE) AS median_value,
    point_count >= 10 AS anomaly_ready,
    point_count >= 14 AND is_forecast AS forecast_ready
FROM team_values
GROUP BY team_id, kpi_name, is_forecast
