SELECT editor, window_start, seq, ts, title, byte_diff
FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, ts) AS window_start FROM page_edits)
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY editor, window_start ORDER BY seq) = 1
