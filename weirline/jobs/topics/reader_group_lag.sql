WITH log AS (
    SELECT DISTINCT * FROM metric_messages
    UNION ALL SELECT DISTINCT * FROM product_messages
    UNION ALL SELECT DISTINCT * FROM user_messages
), positions AS (
    SELECT reader_group, topic, partition_no, next_offset, committed_at
    FROM offset_commits
    QUALIFY commit_seq = max(commit_seq) OVER (PARTITION BY reader_group, topic, partition_no)
)
SELECT positions.*, count(msg_offset) AS unread, min(msg_ts) AS oldest_unread_ts
FROM positions
LEFT JOIN log
  ON log.topic = positions.topic
 AND log.partition_no = positions.partition_no
 AND msg_offset >= next_offset
GROUP BY ALL
