SELECT event_id, received_at, reason, payload FROM checked_events WHERE reason IS NOT NULL
