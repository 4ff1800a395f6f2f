WITH progress AS (
    SELECT partition_no, count(DISTINCT msg_offset) AS messages, max(msg_offset) AS last_offset,
           max(msg_ts) AS progress_ts
    FROM metric_messages
    GROUP BY ALL
)
SELECT *, (epoch_us(max(progress_ts) OVER ()) - epoch_us(progress_ts)) // 1000 AS lag_ms,
       min(progress_ts) OVER () AS complete_until, progress_ts = min(progress_ts) OVER () AS holds_back
FROM progress
