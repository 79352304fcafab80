SELECT
    intake_id,
    staff_no,
    team_id,
    trim(coalesce(agent_name, ''), ' ') AS agent_name,
    trim(coalesce(hire_date, ''), ' ') AS hire_text,
    CASE
        WHEN regexp_full_match(hire_text, '\d{4}-\d\d-\d\d') AND hire_text NOT LIKE '0000%'
        THEN try_cast(hire_text AS DATE)
    END AS hire_date
FROM agent_intake
