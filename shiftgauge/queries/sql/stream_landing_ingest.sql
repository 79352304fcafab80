-- with facts: FROM winning_rows
FROM team_days
JOIN (
    SELECT team_id, date_id, count(*) AS agent_count, max(row_id) AS last_row_id
    FROM facts
    GROUP BY ALL
) USING (team_id, date_id)
