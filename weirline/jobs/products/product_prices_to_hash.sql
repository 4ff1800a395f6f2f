WITH objects AS MATERIALIZED (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_ts, TRY(decode(msg_value)) AS body
    FROM product_messages
    WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), prices AS (
    SELECT partition_no, msg_offset, msg_ts,
           TRY(regexp_extract(body -> '$.id', '^-?\d+$')::BIGINT) AS product_id,
           TRY(regexp_extract(body -> '$.price', '^-?\d+$')::BIGINT) AS price
    FROM objects
    WHERE product_id IS NOT NULL AND price IS NOT NULL
)
SELECT 'redis-sink' AS hash_key, product_id::VARCHAR AS field,
       last(price ORDER BY msg_ts, partition_no, msg_offset)::VARCHAR AS field_value
FROM prices
GROUP BY product_id
