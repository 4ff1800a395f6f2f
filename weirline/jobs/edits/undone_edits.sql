WITH edits AS (
    SELECT * FROM page_edits
    WHERE ts IS NOT NULL AND editor IS NOT NULL AND title IS NOT NULL AND byte_diff IS NOT NULL
)
SELECT edit.seq, edit.channel, edit.title, edit.editor,
       undo.seq AS undo_seq, undo.editor AS undo_editor,
       (epoch_us(undo.ts) - epoch_us(edit.ts)) // 1000 AS undo_after_ms
FROM edits AS edit
LEFT JOIN edits AS undo
  ON undo.channel = edit.channel AND undo.title = edit.title AND undo.editor <> edit.editor
 AND undo.byte_diff::BIGINT = -edit.byte_diff::BIGINT AND undo.byte_diff <> 0
 AND epoch_us(undo.ts) - epoch_us(edit.ts) BETWEEN 1 AND 60000000
WHERE NOT edit.is_bot
QUALIFY row_number() OVER (PARTITION BY edit.seq ORDER BY undo.ts, undo.seq) = 1
