WITH sums AS (
    SELECT team_id, agent_id, kpi_name, sum((kpi_value * 100)::BIGINT) * 100 AS total, count(*) AS n
    FROM fact_values
    GROUP BY ALL
),
means AS (
    SELECT
        team_id,
        agent_id,
        max(n) AS worked_days,
        max(mean) FILTER (kpi_name = 'csat_score')::DECIMAL(14, 4) AS avg_csat,
        max(mean) FILTER (kpi_name = 'resolution_rate')::DECIMAL(14, 4) AS avg_resolution_rate,
        max(mean) FILTER (kpi_name = 'items_handled')::DECIMAL(14, 4) AS avg_items
    FROM (
        SELECT *, (sign(total) * ((2 * abs(total) + n) // (2 * n)))::BIGINT * 0.0001 AS mean
        FROM sums
    )
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (team ORDER BY avg_csat DESC)::INT AS csat_rank,
    rank() OVER (team ORDER BY avg_resolution_rate DESC)::INT AS resolution_rank,
    rank() OVER (team ORDER BY avg_items DESC)::INT AS items_rank,
    count(*) OVER team AS team_size
FROM means
WINDOW team AS (PARTITION BY team_id)
