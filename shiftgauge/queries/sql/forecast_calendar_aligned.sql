SELECT
    team_id,
    kpi_name AS predicted_kpi,
    prediction_date,
    (prediction_date - first_date - last_index)::INT AS days_ahead,
    intercept + slope * (prediction_date - first_date) AS predicted_value,
    predicted_value - 1.96 * sigma AS lower_bound,
    predicted_value + 1.96 * sigma AS upper_bound
FROM forecast_steps
