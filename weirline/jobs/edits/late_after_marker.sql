WITH progress AS (
    SELECT seq, ts,
           max(ts) FILTER ((epoch_us(ts) % 3000 + 3000) % 3000 < 1000) OVER earlier AS marker_ts
    FROM page_edits
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, (epoch_us(marker_ts) - epoch_us(ts)) // 1000 AS behind_ms
FROM progress
WHERE ts < marker_ts
