WITH objects AS MATERIALIZED (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_ts, TRY(decode(msg_value)) AS body
    FROM metric_messages
    WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), fields AS (
    SELECT objects.*, field.key AS field_name, field.type AS kind, field.value AS content
    FROM objects, json_each(body, '$.fields') AS field
    WHERE json_type(body, '$.fields') = 'OBJECT'
), numbers AS (
    SELECT partition_no, msg_offset, field_name,
           if(json_type(body, '$.name') = 'VARCHAR', body ->> '$.name', NULL) AS metric_name,
           TRY(regexp_extract(body -> '$.timestamp', '^-?\d+$')::BIGINT) AS event_ms,
           if(json_type(body, '$.tags.host_ip') = 'VARCHAR', body ->> '$.tags.host_ip', NULL) AS host_ip,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN content::DOUBLE END AS field_value
    FROM fields
), ruled AS (
    SELECT numbers.*, rule_id, threshold, severity
    FROM numbers
    JOIN alert_rules USING (metric_name, field_name)
    WHERE epoch_us(valid_from) <= event_ms::HUGEINT * 1000
    QUALIFY row_number() OVER (
        PARTITION BY partition_no, msg_offset, field_name ORDER BY valid_from DESC, rule_id DESC
    ) = 1
)
SELECT *
FROM ruled
WHERE field_value > threshold AND NOT isnan(threshold)
