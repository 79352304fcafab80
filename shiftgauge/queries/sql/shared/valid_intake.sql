FROM trimmed_intake
WHERE staff_no IS NOT NULL AND length(agent_name) BETWEEN 1 AND 100 AND hire_date IS NOT NULL
