SELECT
    team_id,
    prediction_date,
    team_name,
    service_line_name,
    max(predicted_value) FILTER (predicted_kpi = 'total_items_handled') AS predicted_items,
    max(predicted_value) FILTER (predicted_kpi = 'avg_csat') AS predicted_csat,
    max(predicted_value) FILTER (predicted_kpi = 'avg_resolution_rate')
        AS predicted_resolution_rate,
    max(predicted_value) FILTER (predicted_kpi = 'avg_aht') AS predicted_aht,
    max(predicted_value) FILTER (predicted_kpi = 'avg_sla_compliance') AS predicted_sla_compliance
FROM predictions
JOIN dim_teams USING (team_id)
JOIN dim_service_lines USING (service_line_id)
GROUP BY ALL
