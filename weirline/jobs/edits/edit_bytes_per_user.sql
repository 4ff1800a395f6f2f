SELECT time_bucket(INTERVAL 1 SECOND, received_at) AS window_start,
       time_bucket(INTERVAL 1 SECOND, received_at) + INTERVAL 1 SECOND AS window_end,
       editor,
       coalesce(sum(byte_diff), 0)::BIGINT AS net_bytes
FROM page_edits
GROUP BY ALL
