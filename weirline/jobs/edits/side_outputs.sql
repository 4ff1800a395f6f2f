WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN byte_diff IS NULL THEN 'byte_diff' END,
        CASE WHEN editor IS NULL THEN 'editor' END,
        CASE WHEN ts IS NULL THEN 'ts' END) AS lacks
    FROM page_edits
)
SELECT 'main' AS output_name, seq, editor, NULL AS title, byte_diff, NULL AS missing
FROM checked WHERE lacks = ''
UNION ALL
SELECT 'large_removal', seq, NULL, title, byte_diff, NULL
FROM checked WHERE lacks = '' AND byte_diff <= -500
UNION ALL
SELECT 'incomplete', seq, NULL, NULL, NULL, lacks
FROM checked WHERE lacks <> ''
