SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start,
       time_bucket(INTERVAL 10 SECOND, received_at) + INTERVAL 10 SECOND AS window_end,
       count(*) AS edits,
       count(*) FILTER (is_bot) AS bot_edits,
       coalesce(sum(byte_diff), 0)::BIGINT AS net_bytes
FROM page_edits
GROUP BY ALL
