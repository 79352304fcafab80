WITH filled AS (
    SELECT
        *,
        median(kpi_value::DOUBLE) OVER series AS team_median,
        coalesce(kpi_value::DOUBLE, team_median) AS filled_value
    FROM team_values
    WINDOW series AS (PARTITION BY team_id, kpi_name)
    QUALIFY count(kpi_value) OVER series >= 10
)
SELECT
    *,
    CASE
        WHEN min(filled_value) OVER series = max(filled_value) OVER series THEN 0
        ELSE (filled_value - avg(filled_value) OVER series) / stddev_pop(filled_value) OVER series
    END AS z_score
FROM filled
WINDOW series AS (PARTITION BY team_id, kpi_name)
