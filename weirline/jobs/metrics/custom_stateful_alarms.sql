WITH objects AS MATERIALIZED (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_ts, TRY(decode(msg_value)) AS body
    FROM metric_messages
    WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), samples AS (
    SELECT partition_no, msg_offset, msg_ts,
           if(json_type(body, '$.tags.host_ip') = 'VARCHAR', body ->> '$.tags.host_ip', NULL) AS host_ip,
           if(json_type(body, '$.name') = 'VARCHAR', body ->> '$.name', NULL) AS metric_name,
           CASE WHEN json_type(body, '$.fields.used_percent') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (body ->> '$.fields.used_percent')::DOUBLE END AS used_percent
    FROM objects
    WHERE host_ip IS NOT NULL AND metric_name IS NOT NULL AND used_percent IS NOT NULL
), spells AS (
    -- A spell runs up to and including the next low sample, and so holds at most one alarm.
    SELECT *, row_number() OVER series AS step,
           sum((used_percent < 80)::INT) OVER series - (used_percent < 80)::INT AS spell
    FROM samples
    WINDOW series AS (PARTITION BY host_ip, metric_name ORDER BY msg_ts, partition_no, msg_offset)
), alarmed AS (
    SELECT *
    FROM spells
    QUALIFY max(used_percent) OVER (PARTITION BY host_ip, metric_name, spell ORDER BY step) >= 90
)
SELECT host_ip, metric_name,
       row_number() OVER (PARTITION BY host_ip, metric_name ORDER BY spell) AS alarm_no,
       min(msg_ts) AS opened_at, max(msg_ts) FILTER (used_percent < 80) AS closed_at,
       count(*) FILTER (used_percent >= 80) AS samples, max(used_percent) AS peak_percent
FROM alarmed
GROUP BY host_ip, metric_name, spell
