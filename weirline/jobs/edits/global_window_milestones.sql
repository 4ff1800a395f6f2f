SELECT editor, row_number() OVER so_far AS edits_so_far, seq,
       (sum(coalesce(byte_diff, 0)) OVER so_far)::BIGINT AS net_bytes
FROM page_edits
WINDOW so_far AS (PARTITION BY editor ORDER BY seq)
QUALIFY edits_so_far % 10 = 0
