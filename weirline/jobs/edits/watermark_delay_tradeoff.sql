WITH timed AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM page_edits
    WHERE ts IS NOT NULL
)
SELECT delay_seconds, count(window_end) AS late_rows,
       count(window_end) / greatest((SELECT count(*) FROM timed), 1) AS late_share,
       count(DISTINCT window_end) AS windows_hit
FROM (SELECT unnest([0, 5, 10, 60, 300, 1800]) AS delay_seconds)
LEFT JOIN timed ON window_end <= newest - to_seconds(delay_seconds)
GROUP BY delay_seconds
