WITH objects AS MATERIALIZED (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_ts, TRY(decode(msg_value)) AS body
    FROM product_messages
    WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), events AS (
    SELECT partition_no, msg_offset, msg_ts,
           TRY(regexp_extract(body -> '$.id', '^-?\d+$')::BIGINT) AS product_id,
           if(json_type(body, '$.name') = 'VARCHAR', body ->> '$.name', NULL) AS name,
           TRY(regexp_extract(body -> '$.shopId', '^-?\d+$')::BIGINT) AS shop_id,
           TRY(regexp_extract(body -> '$.price', '^-?\d+$')::BIGINT) AS price,
           TRY(regexp_extract(body -> '$.status', '^-?\d+$')::BIGINT) AS status
    FROM objects
)
SELECT product_id, name, shop_id, price, msg_ts AS updated_at,
       CASE status WHEN 1 THEN 'listed' WHEN -1 THEN 'delisted' WHEN -2 THEN 'frozen'
            ELSE 'unknown' END AS status_name
FROM events
WHERE product_id IS NOT NULL
WINDOW newest AS (PARTITION BY product_id ORDER BY msg_ts DESC, partition_no DESC, msg_offset DESC)
QUALIFY row_number() OVER newest = 1 AND status IS DISTINCT FROM -3
