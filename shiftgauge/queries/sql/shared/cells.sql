-- Every KPI cell of both feeds, with its value.
WITH raw AS (
    SELECT 'file' AS feed, row_id AS record_id, fact_kpi, cell_text
    FROM landing_rows
    UNPIVOT INCLUDE NULLS (
        cell_text FOR fact_kpi IN (
            items_handled, resolution_rate, csat_score, aht_seconds, first_call_resolution,
            concurrent_chats_avg, avg_response_hours, sla_compliance, avg_days_to_close, reopen_rate
        )
    )
    UNION ALL
    SELECT 'event', event_id, fact_kpi, json_extract_string(object, '$.' || fact_kpi)
    FROM (SELECT *, unnest((SELECT list(fact_kpi) FROM kpis)) AS fact_kpi FROM distinct_events)
),
classified AS (
    SELECT
        *,
        trim(cell_text, ' ') AS cell,
        lower(coalesce(cell, '')) IN ('', 'na', 'n/a', 'nan', 'null') AS is_missing,
        regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number,
        CASE WHEN is_number THEN try_cast(cell AS DECIMAL(38, 20)) END AS number,
        CASE
            WHEN kpi_position IN (1, 4) THEN trunc(number)::DECIMAL(22, 2)
            ELSE number::DECIMAL(22, 2)
        END AS scaled
    FROM raw
    JOIN kpis USING (fact_kpi)
)
SELECT *, CASE WHEN scaled BETWEEN least_value AND greatest_value THEN scaled END AS cell_value
FROM classified
