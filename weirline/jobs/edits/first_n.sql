SELECT seq, ts, editor, title, byte_diff
FROM page_edits
ORDER BY seq
LIMIT 5
