WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY seq) AS step
    FROM employee_updates
    WHERE salary IS NOT NULL
), walk AS (
    SELECT seq, shop_id, step, employee_id AS first_employee_id, salary::BIGINT AS blended
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT later.seq, later.shop_id, later.step, first_employee_id,
           trunc((blended + salary) / 2)::BIGINT
    FROM walk
    JOIN numbered AS later
      ON later.shop_id IS NOT DISTINCT FROM walk.shop_id AND later.step = walk.step + 1
)
SELECT seq, shop_id, first_employee_id, blended
FROM walk
