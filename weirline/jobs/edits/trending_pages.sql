WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM page_edits
    WHERE ts IS NOT NULL AND title IS NOT NULL
), activity AS (
    SELECT channel, window_start, title, count(*) AS edits, count(DISTINCT editor) AS editors
    FROM windowed
    GROUP BY ALL
)
SELECT channel, window_start, (row_number() OVER ranking)::INT AS place, title, edits, editors
FROM activity
WINDOW ranking AS (PARTITION BY channel, window_start ORDER BY edits DESC, title)
QUALIFY place <= 3
