SELECT *, max(full_date) OVER () - full_date AS age
FROM fact_daily_metrics
JOIN dim_date USING (date_id)
