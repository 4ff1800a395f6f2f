WITH objects AS MATERIALIZED (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_ts, TRY(decode(msg_value)) AS body
    FROM metric_messages
    WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), fields AS (
    SELECT objects.*, field.key AS field_name, field.type AS kind, field.value AS content
    FROM objects, json_each(body, '$.fields') AS field
    WHERE json_type(body, '$.fields') = 'OBJECT'
)
SELECT partition_no, msg_offset, field_name,
       if(json_type(body, '$.name') = 'VARCHAR', body ->> '$.name', NULL) AS metric_name,
       if(json_type(body, '$.tags.host_ip') = 'VARCHAR', body ->> '$.tags.host_ip', NULL) AS host_ip,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS value_kind,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN content::DOUBLE END AS number_value,
       CASE WHEN kind IN ('VARCHAR', 'BOOLEAN') THEN content ->> '$' END AS text_value
FROM fields
