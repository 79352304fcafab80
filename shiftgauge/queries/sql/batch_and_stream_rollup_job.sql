-- with facts: FROM newest_versions
FROM team_days
JOIN (SELECT team_id, date_id, count(*) AS agent_count FROM facts GROUP BY ALL)
USING (team_id, date_id)
