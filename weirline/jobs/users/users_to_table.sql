WITH objects AS MATERIALIZED (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_ts, TRY(decode(msg_value)) AS body
    FROM user_messages
    WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), decoded AS MATERIALIZED (
    SELECT partition_no, msg_offset, msg_ts,
           TRY(regexp_extract(body -> '$.id', '^-?\d+$')::BIGINT) AS user_id,
           if(json_type(body, '$.username') = 'VARCHAR', body ->> '$.username', NULL) AS username,
           TRY(regexp_extract(body -> '$.age', '^-?\d+$')::INT) AS age,
           TRY(regexp_extract(body -> '$.createDate', '^-?\d+$')::BIGINT) AS create_ms,
           coalesce(json_type(body, '$.createDate'), 'NULL') = 'NULL' AS undated
    FROM objects
), valid AS (
    SELECT *, make_timestamp(create_ms * 1000)::DATE AS create_date
    FROM decoded
    WHERE user_id >= 0 AND length(username) <= 100 AND age IS NOT NULL
      AND (undated OR create_ms BETWEEN -62135596800000 AND 253402300799999)
)
SELECT user_id, username, age, create_date, false AS inserted
FROM user_accounts
UNION ALL
SELECT user_id, username, age, create_date, true
FROM valid
ANTI JOIN user_accounts USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY msg_ts, partition_no, msg_offset) = 1
