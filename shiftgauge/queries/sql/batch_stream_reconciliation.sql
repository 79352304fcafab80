WITH filed AS (
    SELECT * EXCLUDE (row_id, file_path, landed_at, folder, file_date, is_valid) FROM winning_rows
),
streamed AS (
    SELECT * EXCLUDE (event_id, event_ts, received_at, payload, reason) FROM winning_events
),
agreeing AS (SELECT agent_id, date_id, true AS agrees FROM (FROM filed INTERSECT FROM streamed))
SELECT
    date_id,
    count(agrees) AS agree_count,
    count(filed.csat_score + streamed.csat_score) - count(agrees) AS differ_count,
    count(*) FILTER (streamed.team_id IS NULL) AS file_only_count,
    count(*) FILTER (filed.team_id IS NULL) AS stream_only_count,
    coalesce(sum(filed.items_handled::BIGINT - streamed.items_handled), 0)::BIGINT AS items_gap
FROM filed
FULL JOIN streamed USING (agent_id, date_id)
LEFT JOIN agreeing USING (agent_id, date_id)
GROUP BY ALL
