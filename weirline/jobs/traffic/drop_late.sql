WITH timed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
           max(ts) OVER earlier - INTERVAL 10 SECOND AS watermark_ts
    FROM traffic_counts
    WHERE ts IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
    SELECT *, coalesce(watermark_ts < window_start + INTERVAL 1 MINUTE, true) AS stays FROM timed
)
SELECT gateway_id, window_start, count(*) FILTER (stays) AS readings,
       coalesce(sum(vehicles) FILTER (stays), 0)::BIGINT AS vehicle_sum,
       count(*) FILTER (NOT stays) AS dropped
FROM judged
GROUP BY ALL
HAVING readings > 0
