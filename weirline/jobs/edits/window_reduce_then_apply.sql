WITH minutes AS (
    SELECT channel, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, max(ts) AS last_ts,
           coalesce(sum(byte_diff), 0)::BIGINT AS net_bytes
    FROM page_edits
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT channel, window_start, window_start + INTERVAL 1 MINUTE AS window_end, net_bytes,
       net_bytes / 60 AS bytes_per_second,
       (epoch_us(window_start) + 60000000 - epoch_us(last_ts)) // 1000 AS quiet_ms
FROM minutes
