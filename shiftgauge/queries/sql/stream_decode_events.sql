SELECT * EXCLUDE (received_at, payload, reason) FROM checked_events WHERE reason IS NULL
