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
), training AS (
    SELECT * FROM samples WHERE msg_ts < TIMESTAMPTZ '2024-05-18 00:00:00+00'
), centres AS (
    SELECT host_ip, metric_name, list_sort(list(used_percent))[(count(*) + 1) // 2] AS baseline
    FROM training
    GROUP BY ALL
    HAVING count(*) >= 5
), baselines AS (
    SELECT host_ip, metric_name, baseline,
           list_sort(list(abs(used_percent - baseline)))[(count(*) + 1) // 2] AS spread
    FROM training
    JOIN centres USING (host_ip, metric_name)
    GROUP BY ALL
)
SELECT partition_no, msg_offset, host_ip, metric_name, used_percent, baseline, spread,
       (used_percent - baseline) / nullif(spread, 0) AS score
FROM samples
LEFT JOIN baselines USING (host_ip, metric_name)
WHERE msg_ts >= TIMESTAMPTZ '2024-05-18 00:00:00+00'
