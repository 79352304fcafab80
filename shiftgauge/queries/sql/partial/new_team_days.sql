SELECT team_id, date_id, history_days, sum(items_handled)::BIGINT AS total_items_handled
FROM winning_rows
JOIN (SELECT team_id, count(*) AS history_days FROM team_days GROUP BY ALL) USING (team_id)
WHERE history_days >= 10 AND date_id > (SELECT max(date_id) FROM facts)
GROUP BY ALL
