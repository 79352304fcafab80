SELECT
    event_id,
    event_ts,
    received_at,
    payload,
    checked.* EXCLUDE (feed, record_id, fault),
    CASE
        WHEN object IS NULL THEN 'bad_payload'
        WHEN event_ts IS NULL THEN 'missing_time'
        ELSE fault
    END AS reason
FROM distinct_events
JOIN checked_records AS checked ON feed = 'event' AND record_id = event_id
