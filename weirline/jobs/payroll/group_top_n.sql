SELECT shop_id, (row_number() OVER (PARTITION BY shop_id ORDER BY salary, seq))::INT AS place,
       seq, employee_id, salary
FROM employee_updates
WHERE salary IS NOT NULL
QUALIFY place <= 3
