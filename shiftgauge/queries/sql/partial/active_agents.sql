SELECT
    channel_id,
    day AS full_date,
    count(*) FILTER (day = worked.full_date) AS agents_today,
    count(DISTINCT agent_id) FILTER (day - worked.full_date < 7) AS agents_7d,
    count(DISTINCT agent_id) AS agents_28d
FROM (SELECT DISTINCT channel_id, full_date AS day FROM dated_facts)
JOIN dated_facts AS worked USING (channel_id)
WHERE day - worked.full_date BETWEEN 0 AND 27
GROUP BY channel_id, day
ORDER BY channel_id, day
