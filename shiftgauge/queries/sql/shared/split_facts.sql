-- All stored facts, labelled by the cutoffs of those that a query keeps as `facts`.
SELECT
    *,
    metric_id NOT IN (SELECT metric_id FROM facts) AS is_test,
    (resolution_rate <= resolution_cutoff AND csat_score <= csat_cutoff) IS TRUE AS is_weak
FROM fact_daily_metrics
LEFT JOIN cutoffs USING (channel_id)
