SELECT seq, shop_id, count(*) OVER so_far AS updates,
       (sum(salary) OVER so_far)::BIGINT AS salary_sum,
       sum(salary) OVER so_far / count(*) OVER so_far AS salary_mean
FROM employee_updates
WHERE salary IS NOT NULL
WINDOW so_far AS (PARTITION BY shop_id ORDER BY seq)
