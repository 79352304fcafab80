SELECT
    folder,
    full_date AS file_date,
    count(DISTINCT metric_id) AS row_count,
    sum(kpi_value) FILTER (kpi_name = 'items_handled')::BIGINT AS total_items,
    sum(kpi_value) FILTER (kpi_name = 'csat_score')::DECIMAL(20, 2) AS csat_sum,
    10 * count(DISTINCT metric_id) - count(*) AS empty_cells
FROM fact_values
JOIN dim_date USING (date_id)
JOIN dim_channels USING (channel_id)
JOIN folders USING (channel_name)
GROUP BY ALL
