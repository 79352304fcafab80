WITH stints AS (
    SELECT
        agent_id,
        team_id,
        min(full_date) AS first_date,
        max(full_date) AS last_date,
        count(*) AS worked_days
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY agent_id ORDER BY full_date)
                - row_number() OVER (PARTITION BY agent_id, team_id ORDER BY full_date) AS island
        FROM dated_facts
    )
    GROUP BY agent_id, team_id, island
)
SELECT
    agent_id,
    row_number() OVER career::INT AS stint_no,
    stints.team_id,
    first_date,
    last_date,
    worked_days,
    lead(stints.team_id) OVER career AS next_team_id,
    stints.team_id = dim_agents.team_id AS matches_roster
FROM stints
JOIN dim_agents USING (agent_id)
WINDOW career AS (PARTITION BY agent_id ORDER BY first_date)
