WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER by_time + INTERVAL 5 SECOND, true) AS opens
    FROM page_edits
    WHERE editor IS NOT NULL AND ts IS NOT NULL
    WINDOW by_time AS (PARTITION BY editor ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY editor ORDER BY ts, seq) AS session_no FROM marked
)
SELECT editor, min(ts) AS session_start, max(ts) + INTERVAL 5 SECOND AS session_end,
       count(*) AS edits, coalesce(sum(byte_diff), 0)::BIGINT AS net_bytes
FROM numbered
GROUP BY editor, session_no
