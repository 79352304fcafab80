SELECT team_id, kpi_name, full_date, x AS day_index, kpi_value FROM team_points
