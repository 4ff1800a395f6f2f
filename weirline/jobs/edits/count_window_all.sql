SELECT window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       coalesce(sum(byte_diff), 0)::BIGINT AS net_bytes
FROM (SELECT *, (row_number() OVER (ORDER BY seq) + 99) // 100 AS window_no FROM page_edits)
GROUP BY window_no
HAVING count(*) = 100
