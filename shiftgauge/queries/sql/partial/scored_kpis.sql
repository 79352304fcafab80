SELECT team_id, date_id, kpi_name FROM standardized_values
