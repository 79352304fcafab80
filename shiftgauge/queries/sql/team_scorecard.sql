SELECT
    team_id,
    kpi_name,
    team_name,
    avg(kpi_value) AS actual_value,
    target_value,
    CASE
        WHEN count(kpi_value) = 0 THEN 'none'
        WHEN sum((kpi_value - target_value) * if(higher_is_better, 1, -1)) >= 0 THEN 'green'
        WHEN sum((kpi_value - amber_limit) * if(higher_is_better, 1, -1)) >= 0 THEN 'amber'
        ELSE 'red'
    END AS rating
FROM dim_teams
JOIN kpi_targets USING (channel_id)
LEFT JOIN fact_values USING (team_id, kpi_name)
GROUP BY ALL
