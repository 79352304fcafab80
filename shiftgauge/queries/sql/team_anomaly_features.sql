SELECT team_id, date_id, kpi_name, filled_value, kpi_value IS NULL AS was_filled, z_score
FROM standardized_values
