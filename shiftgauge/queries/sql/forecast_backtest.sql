WITH known AS (
    SELECT
        team_id,
        kpi_name,
        sunday.full_date AS origin,
        x,
        y,
        regr_slope(y, x) OVER fit AS slope,
        regr_intercept(y, x) OVER fit AS intercept
    FROM team_points
    JOIN dim_date AS sunday ON team_points.full_date <= sunday.full_date
    WHERE is_forecast AND isodow(sunday.full_date) = 7
    WINDOW fit AS (PARTITION BY team_id, kpi_name, sunday.full_date)
    QUALIFY count(*) OVER fit >= 14
),
fits AS (
    SELECT
        team_id,
        kpi_name,
        origin,
        slope,
        intercept,
        stddev_pop(y - intercept - slope * x) AS sigma,
        arg_max(y, x) AS last_known
    FROM known
    GROUP BY ALL
),
tests AS (
    SELECT *, abs(y - intercept - slope * x) AS miss
    FROM fits
    JOIN team_points USING (team_id, kpi_name)
    WHERE full_date - origin BETWEEN 1 AND 7
)
SELECT
    team_id,
    kpi_name,
    count(DISTINCT origin) AS origin_count,
    count(*) AS test_count,
    avg(miss) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    avg(abs(y - last_known)) AS naive_mae,
    count(*) FILTER (miss <= 1.96 * sigma + 1e-9) AS covered_count
FROM tests
GROUP BY ALL
