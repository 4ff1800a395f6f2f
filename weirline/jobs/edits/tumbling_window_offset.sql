SELECT channel, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS edits,
       coalesce(sum(byte_diff), 0)::BIGINT AS net_bytes
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, ts, INTERVAL 45 MINUTE) AS window_start FROM page_edits)
WHERE ts IS NOT NULL
GROUP BY channel, window_start
