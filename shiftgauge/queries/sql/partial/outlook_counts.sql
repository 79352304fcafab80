-- with facts: FROM aged_facts WHERE age >= 7
SELECT
    agent_id,
    count(*) FILTER (NOT is_test) AS history_days,
    count(*) FILTER (is_test) AS test_days,
    avg(is_weak::INT) FILTER (is_test) AS actual_share
FROM split_facts
GROUP BY ALL
HAVING history_days > 0
