SELECT
    strftime(full_date, '%Y%m%d')::BIGINT AS date_id,
    full_date,
    isodow(full_date)::INT AS day_of_week,
    week(full_date)::INT AS week_num,
    month(full_date)::INT AS month_num,
    quarter(full_date)::INT AS quarter
FROM (
    SELECT unnest(generate_series(min(day), max(day) + 7, INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT full_date AS day FROM dim_date UNION ALL SELECT hire_date FROM dim_agents)
    EXCEPT
    SELECT full_date FROM dim_date
)
