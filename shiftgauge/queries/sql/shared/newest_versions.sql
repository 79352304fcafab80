FROM (
    FROM fact_daily_metrics
    UNION ALL BY NAME
    FROM loaded_rows WHERE is_valid
    UNION ALL BY NAME
    FROM checked_events WHERE reason IS NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY agent_id, date_id
    ORDER BY coalesce(event_ts, landed_at) DESC NULLS LAST, event_id DESC NULLS LAST, row_id DESC
)
