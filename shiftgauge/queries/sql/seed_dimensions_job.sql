WITH channels AS (
    SELECT
        row_number() OVER (ORDER BY channel_name, direction) AS channel_id, channel_name, direction
    FROM (SELECT channel_name, unnest(['Inbound', 'Outbound']) AS direction FROM folders)
),
teams AS (
    SELECT
        row_number() OVER (ORDER BY service_line_id, channel_id) AS team_id,
        service_line_name || ' - ' || channel_name || ' ' || direction AS team_name,
        channel_id,
        channel_name
    FROM (SELECT *, unnest(range(1, 9)) AS channel_id FROM dim_service_lines)
    JOIN channels USING (channel_id)
),
agents AS (
    SELECT
        row_number() OVER (ORDER BY staff_no) AS agent_id,
        staff_no,
        agent_name,
        hire_date,
        ntile((SELECT count(*) FROM teams)) OVER (ORDER BY staff_no) AS team_id
    FROM (FROM valid_intake QUALIFY intake_id = max(intake_id) OVER (PARTITION BY staff_no))
)
FROM agents JOIN teams USING (team_id)
