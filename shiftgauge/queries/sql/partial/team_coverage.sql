-- What a night leaves in each table per team, provided that no anomaly scores tie.
-- with facts: FROM upserted_facts
WITH series AS (
    SELECT team_id, count(*) AS days, count(kpi_value) AS points, is_forecast
    FROM team_values
    GROUP BY team_id, kpi_name, is_forecast
)
SELECT
    team_id,
    (SELECT count(*) FROM facts WHERE team_id = team.team_id) AS fact_rows,
    coalesce(max(days), 0) AS team_days,
    coalesce(sum(days) FILTER (points >= 10), 0)::BIGINT AS anomaly_rows,
    7 * count(*) FILTER (is_forecast AND points >= 14) AS forecast_rows,
    (
        SELECT count(*) FROM dim_agents SEMI JOIN facts USING (agent_id)
        WHERE dim_agents.team_id = team.team_id
    ) AS scored_agents,
    if(max(days) >= 10, ceil((max(days) - 1) / 20), 0)::BIGINT AS flagged_days
FROM dim_teams AS team
LEFT JOIN series USING (team_id)
GROUP BY team_id
