SELECT agent_id, team_id, channel_id, date_id, event_id, resolution_rate, csat_score
FROM winning_events
JOIN cutoffs USING (channel_id)
WHERE resolution_rate <= resolution_cutoff AND csat_score <= csat_cutoff
