SELECT editor, (row_number() OVER (PARTITION BY editor ORDER BY seq))::INT AS place,
       seq, title, byte_diff
FROM page_edits
QUALIFY place <= 2
