-- All ten KPIs of every team-day, nulls included.
SELECT
    team_id, date_id, full_date, kpi_name, kpi_position, is_forecast,
    kpi_value::DECIMAL(20, 2) AS kpi_value
FROM team_days
UNPIVOT INCLUDE NULLS (kpi_value FOR kpi_name IN (COLUMNS(* EXCLUDE (team_id, date_id))))
JOIN dim_date USING (date_id)
JOIN kpis ON team_kpi = kpi_name
