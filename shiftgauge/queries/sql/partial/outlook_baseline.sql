-- with facts: FROM aged_facts WHERE age >= 7
SELECT avg(is_weak::INT) AS weak_share, max(date_id) AS last_date_id
FROM split_facts
WHERE NOT is_test
