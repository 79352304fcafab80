WITH sums AS (
    SELECT team_id, date_id, fact_kpi, sum((number * 100)::BIGINT) AS total, count(*) AS n
    FROM winning_events
    UNPIVOT (number FOR fact_kpi IN (csat_score, resolution_rate, aht_seconds, sla_compliance))
    GROUP BY ALL
)
SELECT
    team_id,
    full_date,
    team_kpi AS kpi_name,
    ((sign(total) * ((2 * abs(total) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(12, 2)
        AS live_value,
    lower_bound,
    upper_bound,
    if(live_value < lower_bound, 'below', 'above') AS side
FROM sums
JOIN kpis USING (fact_kpi)
JOIN dim_date USING (date_id)
JOIN predictions USING (team_id)
WHERE predicted_kpi = team_kpi
    AND prediction_date = full_date
    AND live_value NOT BETWEEN lower_bound AND upper_bound
