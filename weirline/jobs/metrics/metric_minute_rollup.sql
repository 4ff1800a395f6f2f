WITH objects AS MATERIALIZED (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_ts, TRY(decode(msg_value)) AS body
    FROM metric_messages
    WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), decoded AS (
    SELECT if(json_type(body, '$.tags.cluster') = 'VARCHAR', body ->> '$.tags.cluster', NULL) AS cluster_name,
           if(json_type(body, '$.tags.host_ip') = 'VARCHAR', body ->> '$.tags.host_ip', NULL) AS host_ip,
           if(json_type(body, '$.name') = 'VARCHAR', body ->> '$.name', NULL) AS metric_name,
           TRY(regexp_extract(body -> '$.timestamp', '^-?\d+$')::BIGINT) AS event_ms,
           CASE WHEN json_type(body, '$.fields.used_percent') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (body ->> '$.fields.used_percent')::DOUBLE END AS used_percent
    FROM objects
)
SELECT cluster_name, metric_name,
       time_bucket(INTERVAL 1 MINUTE, make_timestamptz(event_ms * 1000)) AS minute_start,
       count(*) AS samples, count(DISTINCT host_ip) AS hosts,
       avg(used_percent) AS mean_percent, max(used_percent) AS max_percent
FROM decoded
WHERE metric_name IS NOT NULL AND used_percent IS NOT NULL
  AND event_ms BETWEEN -62135596800000 AND 253402300799999
GROUP BY ALL
