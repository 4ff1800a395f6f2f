WITH extremes AS (
    SELECT seq, editor,
           min({diff: byte_diff, seq: seq, title: title}) OVER so_far AS low,
           max({diff: byte_diff, age: ~seq, title: title}) OVER so_far AS high
    FROM page_edits
    WHERE byte_diff IS NOT NULL
    WINDOW so_far AS (PARTITION BY editor ORDER BY seq)
)
SELECT seq, editor, low.seq AS min_seq, low.title AS min_title, low.diff AS min_diff,
       ~high.age AS max_seq, high.title AS max_title, high.diff AS max_diff
FROM extremes
