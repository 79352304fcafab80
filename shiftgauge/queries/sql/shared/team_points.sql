SELECT
    *,
    (full_date - min(full_date) OVER series)::INT AS x,
    kpi_value::DOUBLE AS y,
    count(*) OVER series AS point_count
FROM team_values
WHERE kpi_value IS NOT NULL
WINDOW series AS (PARTITION BY team_id, kpi_name)
