WITH stored AS (
    SELECT row_key, col_family, qualifier, arg_max(cell_value, seq) AS old_value
    FROM wide_cells
    GROUP BY ALL
), puts AS (
    SELECT encode(username) AS row_key, 'info' AS col_family, unnest(['bar', 'age']) AS qualifier,
           encode(unnest([max(user_id), arg_max(age, user_id)])::VARCHAR) AS new_value
    FROM user_accounts
    WHERE username <> ''
    GROUP BY username
)
SELECT hex(row_key) AS row_key_hex, col_family, qualifier,
       hex(coalesce(new_value, old_value)) AS value_hex,
       CASE WHEN old_value IS NULL THEN 'added'
            WHEN new_value IS NULL THEN 'kept'
            ELSE 'replaced' END AS outcome
FROM stored
FULL JOIN puts USING (row_key, col_family, qualifier)
