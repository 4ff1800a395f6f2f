WITH starts AS (
    SELECT partition_no, min(msg_offset) AS start_offset
    FROM metric_messages
    WHERE msg_ts >= TIMESTAMPTZ '2024-05-18 00:00:00+00'
    GROUP BY ALL
)
SELECT DISTINCT partition_no, msg_offset, start_offset, msg_ts,
       octet_length(msg_value)::INT AS value_bytes
FROM metric_messages
JOIN starts USING (partition_no)
WHERE msg_offset >= start_offset
