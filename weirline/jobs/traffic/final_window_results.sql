WITH judged AS (
    SELECT gateway_id, time_bucket(INTERVAL 4 SECOND, ts) AS window_start,
           window_start + INTERVAL 4 SECOND AS window_end,
           max(ts) OVER earlier - INTERVAL 10 SECOND AS watermark,
           max(ts) OVER () - INTERVAL 10 SECOND AS last_watermark
    FROM traffic_counts
    WHERE ts IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT gateway_id, window_start, window_end, count(*) AS readings
FROM judged
WHERE (watermark IS NULL OR window_end > watermark) AND window_end <= last_watermark
GROUP BY ALL
