-- with facts: FROM aged_facts WHERE age >= 14
SELECT
    channel_id,
    count(*) FILTER (NOT is_test) AS train_rows,
    count(*) FILTER (is_test) AS test_rows,
    count(*) FILTER (is_test AND is_weak) AS positives
FROM split_facts
GROUP BY ALL
HAVING train_rows > 0 AND test_rows > 0
