WITH steps AS (
    SELECT *, window_start + to_minutes(unnest(range(10, 70, 10))) AS step_end
    FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS window_start FROM page_edits)
)
SELECT channel, window_start, step_end, count(*) AS edits,
       coalesce(sum(byte_diff), 0)::BIGINT AS net_bytes
FROM steps
WHERE ts < step_end
GROUP BY ALL
