SELECT
    dated_facts.*,
    (resolution_rate <= resolution_cutoff AND csat_score <= csat_cutoff)::INT AS risk_label
FROM dated_facts
JOIN cutoffs USING (channel_id)
