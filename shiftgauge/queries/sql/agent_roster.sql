SELECT agent_id, agent_name, team_id, team_name, channel_id, channel_name, direction, folder
FROM dim_agents
JOIN dim_teams USING (team_id)
JOIN dim_channels USING (channel_id)
LEFT JOIN folders USING (channel_name)
