SELECT channel_id, kpi_name, list_sort(list(kpi_value::DOUBLE)) AS sorted_values
FROM fact_values
GROUP BY ALL
