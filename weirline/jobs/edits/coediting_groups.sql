WITH RECURSIVE spokes AS (
    SELECT DISTINCT editor,
           min(editor) OVER (PARTITION BY channel, title, time_bucket(INTERVAL 1 MINUTE, ts)) AS hub
    FROM page_edits
    WHERE NOT is_bot AND editor IS NOT NULL AND title IS NOT NULL AND ts IS NOT NULL
), links AS (
    SELECT editor, hub AS neighbour FROM spokes UNION SELECT hub, editor FROM spokes
), reached AS (
    -- A group's first name has no smaller neighbour, so only such names need to be spread.
    SELECT editor, editor AS origin FROM links GROUP BY editor HAVING editor <= min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (editor) WHERE origin < neighbour
), named AS (
    SELECT editor, min(origin) AS group_name FROM reached GROUP BY editor
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size
FROM named
