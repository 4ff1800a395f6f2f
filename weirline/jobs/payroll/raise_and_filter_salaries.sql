SELECT seq, employee_id, salary::BIGINT + 5000 AS new_salary
FROM employee_updates
WHERE new_salary >= 40000
