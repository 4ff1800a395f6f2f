SELECT editor, count(*) AS edits, sum(byte_diff)::BIGINT AS net_bytes,
       var_pop(byte_diff) AS diff_variance
FROM page_edits
WHERE byte_diff IS NOT NULL
GROUP BY editor
