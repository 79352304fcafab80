SELECT
    agent_id,
    date_id,
    event_id,
    ((resolution_rate <= resolution_cutoff AND csat_score <= csat_cutoff) IS TRUE)::INT
        AS rule_label
FROM winning_events
LEFT JOIN cutoffs USING (channel_id)
