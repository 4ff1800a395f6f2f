SELECT seq, revision_id, ts, received_at, editor, byte_diff
FROM page_edits
QUALIFY revision_id IS NULL OR row_number() OVER (PARTITION BY revision_id ORDER BY seq) = 1
