WITH levels AS (
    SELECT channel, title, seq, sum(byte_diff) OVER (PARTITION BY channel, title ORDER BY seq) AS level
    FROM page_edits
    WHERE title IS NOT NULL AND byte_diff IS NOT NULL
), sizes AS (
    SELECT *, (level - least(0, min(level) OVER so_far))::BIGINT AS size
    FROM levels
    WINDOW so_far AS (PARTITION BY channel, title ORDER BY seq)
)
SELECT channel, title, count(*) AS edits, arg_max(size, seq) AS final_size, max(size) AS peak_size
FROM sizes
GROUP BY ALL
