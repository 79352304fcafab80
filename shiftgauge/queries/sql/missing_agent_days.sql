SELECT agent_id, date_id, team_id
FROM dim_agents
JOIN dim_date ON full_date >= hire_date
ANTI JOIN facts USING (agent_id, date_id)
