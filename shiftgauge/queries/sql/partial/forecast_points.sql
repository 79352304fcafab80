SELECT team_id, kpi_name, x, y FROM team_points WHERE is_forecast AND point_count >= 14
