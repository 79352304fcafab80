SELECT
    agent_id,
    date_id,
    team_id,
    event_ts,
    items_handled,
    resolution_rate,
    csat_score,
    count(*) OVER agent AS reported_days,
    sum(items_handled) OVER agent::BIGINT AS total_items
FROM winning_events
WINDOW agent AS (PARTITION BY agent_id)
QUALIFY date_id = max(date_id) OVER agent
