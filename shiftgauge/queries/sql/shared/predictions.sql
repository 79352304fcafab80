SELECT
    team_id,
    kpi_name AS predicted_kpi,
    prediction_date,
    line::DECIMAL(18, 4) AS predicted_value,
    (line - 1.96 * sigma)::DECIMAL(18, 4) AS lower_bound,
    (line + 1.96 * sigma)::DECIMAL(18, 4) AS upper_bound
FROM (SELECT *, intercept + slope * (last_index + step) AS line FROM forecast_steps)
