FROM fact_daily_metrics
