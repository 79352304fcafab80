-- Three decimals hold a fifth of the way between two hundredths exactly.
SELECT
    channel_id,
    count(*) AS fact_rows,
    quantile_cont(resolution_rate::DOUBLE, 0.2)::DECIMAL(8, 3) AS resolution_cutoff,
    quantile_cont(csat_score::DOUBLE, 0.2)::DECIMAL(8, 3) AS csat_cutoff
FROM facts
GROUP BY ALL
