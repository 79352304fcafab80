SELECT
    (SELECT coalesce(max(agent_id), 0) FROM dim_agents)
        + row_number() OVER (ORDER BY staff_no) AS agent_id,
    staff_no,
    team_id,
    agent_name,
    hire_date
FROM (
    FROM valid_intake SEMI JOIN dim_teams USING (team_id)
    QUALIFY intake_id = max(intake_id) OVER (PARTITION BY staff_no)
)
