SELECT coalesce(strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d/%H'), 'unknown') AS bucket,
       count(*) AS edits, coalesce(sum(byte_diff), 0)::BIGINT AS net_bytes,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM page_edits
GROUP BY ALL
