SELECT
    channel_id,
    kpi_name,
    channel_name,
    direction,
    count(*) AS value_count,
    avg(kpi_value) AS actual_value,
    target_value,
    sum((kpi_value - target_value) * if(higher_is_better, 1, -1)) >= 0 AS meets_target
FROM fact_values
JOIN dim_channels USING (channel_id)
LEFT JOIN kpi_targets USING (channel_id, kpi_name)
GROUP BY ALL
