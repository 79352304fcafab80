SELECT
    agent_id,
    date_id,
    channel_id,
    count(*) OVER peers AS peer_count,
    (
        resolution_rate <= (quantile_cont(resolution_rate::DOUBLE, 0.2) OVER peers)::DECIMAL(8, 3)
        AND csat_score <= (quantile_cont(csat_score::DOUBLE, 0.2) OVER peers)::DECIMAL(8, 3)
    )::INT AS risk_label
FROM facts
WINDOW peers AS (PARTITION BY channel_id, date_id)
