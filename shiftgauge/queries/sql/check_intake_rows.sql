SELECT intake_id, problem, staff_no
FROM (
    SELECT
        intake_id,
        staff_no,
        staff_no IS NULL AS missing_staff_no,
        agent_name = '' AS missing_name,
        length(agent_name) > 100 AS long_name,
        hire_text = '' AS missing_hire_date,
        hire_text <> '' AND hire_date IS NULL AS bad_hire_date
    FROM trimmed_intake
)
UNPIVOT (applies FOR problem IN (COLUMNS(* EXCLUDE (intake_id, staff_no))))
WHERE applies
