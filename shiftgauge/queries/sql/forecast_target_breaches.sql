SELECT
    team_id,
    predicted_kpi,
    target_value,
    count(*)::INT AS breach_days,
    min(prediction_date) AS first_breach_date,
    arg_max(predicted_value, abs(predicted_value - target_value)) AS worst_value
FROM predictions
JOIN dim_teams USING (team_id)
JOIN kpi_targets USING (channel_id)
JOIN kpis ON team_kpi = predicted_kpi AND fact_kpi = kpi_name
WHERE kpi_name <> 'items_handled'
    AND if(higher_is_better, predicted_value < target_value, predicted_value > target_value)
GROUP BY ALL
