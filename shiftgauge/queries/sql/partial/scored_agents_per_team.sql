SELECT team_id, team_name, count(*) AS agent_count
FROM dim_agents
SEMI JOIN facts USING (agent_id)
JOIN dim_teams USING (team_id)
GROUP BY ALL
