WITH messages AS (
    SELECT 'metrics' AS job, * FROM metric_messages
    UNION SELECT 'prices', * FROM product_messages
    UNION SELECT 'users', * FROM user_messages
), objects AS MATERIALIZED (
    SELECT job, partition_no, msg_offset, msg_ts, TRY(decode(msg_value)) AS text,
           if(json_type(TRY_CAST(text AS JSON)) = 'OBJECT', text, NULL) AS body
    FROM messages
), decoded AS MATERIALIZED (
    SELECT job, partition_no, msg_offset, msg_ts, body,
           if(json_type(body, '$.name') = 'VARCHAR', body ->> '$.name', '') AS name,
           if(json_type(body, '$.username') = 'VARCHAR', body ->> '$.username', NULL) AS username,
           TRY(regexp_extract(body -> '$.id', '^-?\d+$')::BIGINT) AS id,
           TRY(regexp_extract(body -> '$.price', '^-?\d+$')::BIGINT) AS price,
           TRY(regexp_extract(body -> '$.age', '^-?\d+$')::INT) AS age,
           TRY(regexp_extract(body -> '$.createDate', '^-?\d+$')::BIGINT) AS create_ms,
           coalesce(json_type(body, '$.createDate'), 'NULL') = 'NULL' AS undated
    FROM objects
), validated AS (
    SELECT job, partition_no, msg_offset, msg_ts, id, CASE
        WHEN body IS NULL THEN 'value is not a UTF-8 JSON object'
        WHEN job = 'metrics' AND name = '' THEN 'name is not a non-empty string'
        WHEN job = 'prices' AND id IS NULL THEN 'id is not a 64-bit integer'
        WHEN job = 'prices' AND price IS NULL THEN 'price is not a 64-bit integer'
        WHEN job <> 'users' THEN NULL
        WHEN id IS NULL OR id < 0 THEN 'id is not a non-negative 64-bit integer'
        WHEN username IS NULL OR length(username) > 100
            THEN 'username is not a string of up to 100 characters'
        WHEN age IS NULL THEN 'age is not a 32-bit integer'
        WHEN undated OR create_ms BETWEEN -62135596800000 AND 253402300799999 THEN NULL
        ELSE 'createDate is not a time in epoch milliseconds'
    END AS reason
    FROM decoded
), judged AS (
    SELECT job, partition_no, msg_ts, CASE
        WHEN reason IS NOT NULL OR job <> 'users' THEN reason
        WHEN id IN (SELECT user_id FROM user_accounts) OR row_number() OVER claims > 1
            THEN 'id is already in the table'
    END AS reason
    FROM validated
    WINDOW claims AS (PARTITION BY job, id, reason ORDER BY msg_ts, partition_no, msg_offset)
)
SELECT job, partition_no, reason, count(*) AS messages,
       min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
