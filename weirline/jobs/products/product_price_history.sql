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
), marked AS (
    SELECT *, row_number() OVER history AS step, price IS DISTINCT FROM lag(price) OVER history AS opens
    FROM prices
    WINDOW history AS (PARTITION BY product_id ORDER BY msg_ts, partition_no, msg_offset)
), periods AS (
    SELECT product_id, period_no::BIGINT AS period_no, price,
           min(msg_ts) AS valid_from, count(*) AS messages
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY product_id ORDER BY step) AS period_no FROM marked)
    GROUP BY ALL
)
SELECT product_id, period_no, price, lag(price) OVER history AS previous_price,
       valid_from, lead(valid_from) OVER history AS valid_to, messages
FROM periods
WINDOW history AS (PARTITION BY product_id ORDER BY period_no)
