SELECT seq, employee_id, shop_id, salary,
       CASE WHEN shop_id IS NULL THEN 63
            WHEN shop_id = 1 THEN 62
            ELSE ((shop_id % 62 + 62) % 62)::INT END AS partition_no
FROM employee_updates
