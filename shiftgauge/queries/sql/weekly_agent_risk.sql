SELECT
    *,
    risk_flag AND NOT lag(risk_flag, 1, false) OVER (PARTITION BY agent_id ORDER BY week_start)
        AS newly_flagged
FROM (
    SELECT
        agent_id,
        date_trunc('week', full_date)::DATE AS week_start,
        count(*)::INT AS worked_days,
        sum(risk_label)::INT AS risk_days,
        avg(risk_label) AS risk_share,
        avg(risk_label) >= 0.5 AS risk_flag
    FROM labelled_facts
    GROUP BY ALL
)
