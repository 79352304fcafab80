-- Negating the dates of the earlier facts lets one rollup cover the states before and after a load.
FROM upserted_facts
UNION ALL BY NAME
SELECT * REPLACE (-date_id AS date_id) FROM fact_daily_metrics
