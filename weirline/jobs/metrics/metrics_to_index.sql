WITH objects AS MATERIALIZED (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_ts, TRY(decode(msg_value)) AS body
    FROM metric_messages
    WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
)
SELECT partition_no, msg_offset, body ->> '$.name' AS index_name,
       concat_ws(':', topic, partition_no, msg_offset) AS doc_id, body
FROM objects
WHERE json_type(body, '$.name') = 'VARCHAR' AND index_name <> ''
