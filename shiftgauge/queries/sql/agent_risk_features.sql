WITH filled AS (
    SELECT
        metric_id,
        'z_' || kpi_name AS feature,
        coalesce(stored::DOUBLE, median(stored::DOUBLE) OVER (PARTITION BY kpi_name)) AS number
    FROM facts
    UNPIVOT INCLUDE NULLS (
        stored FOR kpi_name
        IN (COLUMNS(* EXCLUDE (metric_id, agent_id, team_id, channel_id, date_id)))
    )
),
scaled AS (
    SELECT
        metric_id,
        feature,
        CASE
            WHEN min(number) OVER kpi = max(number) OVER kpi THEN 0
            ELSE (number - avg(number) OVER kpi) / stddev_pop(number) OVER kpi
        END AS z_score
    FROM filled
    WINDOW kpi AS (PARTITION BY feature)
)
PIVOT scaled
ON feature IN (
    z_items_handled, z_resolution_rate, z_csat_score, z_aht_seconds, z_first_call_resolution,
    z_concurrent_chats_avg, z_avg_response_hours, z_sla_compliance, z_avg_days_to_close,
    z_reopen_rate
)
USING max(z_score)
