FROM checked_events
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY agent_id, date_id ORDER BY event_ts DESC, event_id DESC) = 1
