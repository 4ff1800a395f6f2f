WITH timed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
           max(ts) OVER earlier - INTERVAL 10 SECOND AS watermark_ts
    FROM traffic_counts
    WHERE ts IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, sensor_id, gateway_id, ts, vehicles,
       window_start + INTERVAL 1 MINUTE AS window_end, watermark_ts
FROM timed
WHERE watermark_ts >= window_start + INTERVAL 3 MINUTE
