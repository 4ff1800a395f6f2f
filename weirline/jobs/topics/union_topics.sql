WITH united AS (
    FROM metric_messages
    UNION ALL FROM product_messages
    UNION ALL FROM user_messages
    UNION ALL FROM user_messages
)
SELECT topic, partition_no, count(*) AS row_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes, max(msg_offset) AS max_offset
FROM united
GROUP BY ALL
