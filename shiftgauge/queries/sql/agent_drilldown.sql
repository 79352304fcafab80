SELECT
    agent_id,
    full_date,
    agent_name,
    facts.team_id,
    team_name,
    channel_name,
    direction,
    facts.* EXCLUDE (metric_id, agent_id, team_id, channel_id, date_id)
FROM facts
JOIN dim_date USING (date_id)
JOIN dim_channels USING (channel_id)
JOIN dim_teams USING (team_id)
JOIN dim_agents USING (agent_id)
WHERE (SELECT max(full_date) FROM dated_facts) - full_date < 90
