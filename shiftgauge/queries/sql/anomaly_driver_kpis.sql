SELECT DISTINCT ON (team_id, date_id)
    team_id, date_id, kpi_name AS driver_kpi, filled_value AS driver_value, team_median, z_score
FROM standardized_values
QUALIFY abs(z_score) >= max(abs(z_score)) OVER (PARTITION BY team_id, date_id) - 1e-9
ORDER BY kpi_position
