WITH objects AS MATERIALIZED (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_ts, TRY(decode(msg_value)) AS body
    FROM product_messages
    WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), events AS (
    SELECT TRY(regexp_extract(body -> '$.shopId', '^-?\d+$')::BIGINT) AS shop_id,
           if(json_type(body, '$.tags[0]') = 'VARCHAR', body ->> '$.tags[0]', NULL) AS first_tag,
           TRY(regexp_extract(body -> '$.status', '^-?\d+$')::BIGINT) AS status,
           TRY(regexp_extract(body -> '$.id', '^-?\d+$')::BIGINT) AS product_id,
           TRY(regexp_extract(body -> '$.price', '^-?\d+$')::BIGINT) AS price
    FROM objects
)
SELECT shop_id, first_tag, coalesce(status = 1, false) AS listed,
       count(*) AS messages, count(DISTINCT product_id) AS products, max(price) AS max_price
FROM events
GROUP BY ALL
