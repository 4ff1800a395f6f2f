WITH starts AS (
    SELECT topic, partition_no, arg_max(next_offset, commit_seq) AS start_offset
    FROM offset_commits
    WHERE reader_group = 'metric-group'
    GROUP BY ALL
)
SELECT DISTINCT partition_no, msg_offset, start_offset, msg_ts,
       octet_length(msg_value)::INT AS value_bytes
FROM metric_messages
JOIN starts USING (topic, partition_no)
WHERE msg_offset >= start_offset
