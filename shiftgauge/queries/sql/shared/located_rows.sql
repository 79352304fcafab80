SELECT
    *,
    split_part(file_path, '/', 1) AS folder,
    CASE
        WHEN regexp_full_match(file_path, '(call|chat|email|issue_resolution)/\d{4}-\d\d-\d\d\.csv')
            AND file_path NOT LIKE '%/0000-%'
        THEN try_cast(file_path[-14:-5] AS DATE)
    END AS file_date
FROM landing_rows
