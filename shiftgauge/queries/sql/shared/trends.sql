WITH lines AS (
    SELECT team_id, kpi_name, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM team_points
    WHERE is_forecast AND point_count >= 14
    GROUP BY ALL
)
SELECT
    team_id,
    kpi_name,
    point_count,
    min(full_date) AS first_date,
    max(x) AS last_index,
    slope,
    intercept,
    stddev_pop(y - intercept - slope * x) AS sigma
FROM team_points
JOIN lines USING (team_id, kpi_name)
GROUP BY ALL
