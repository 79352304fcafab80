SELECT
    agent_id,
    min(full_date) AS start_date,
    max(full_date) AS end_date,
    count(*)::INT AS streak_days,
    avg(csat_score) AS avg_csat,
    bool_or(is_latest) AS is_open
FROM (
    SELECT
        *,
        full_date = max(full_date) OVER (PARTITION BY agent_id) AS is_latest,
        row_number() OVER (PARTITION BY agent_id ORDER BY full_date)
            - row_number() OVER (PARTITION BY agent_id, risk_label ORDER BY full_date) AS island
    FROM labelled_facts
)
WHERE risk_label = 1
GROUP BY agent_id, island
HAVING count(*) >= 3
