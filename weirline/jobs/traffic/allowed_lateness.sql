WITH timed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
           max(ts) OVER earlier - INTERVAL 10 SECOND AS watermark_ts
    FROM traffic_counts
    WHERE ts IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
    SELECT *, coalesce(watermark_ts < window_start + INTERVAL 1 MINUTE, true) AS timely
    FROM timed
    WHERE coalesce(watermark_ts < window_start + INTERVAL 3 MINUTE, true)
)
SELECT gateway_id, window_start, count(*) FILTER (timely) AS on_time,
       count(*) FILTER (NOT timely) AS corrections, coalesce(sum(vehicles), 0)::BIGINT AS vehicle_sum
FROM judged
GROUP BY ALL
