WITH objects AS MATERIALIZED (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_ts, TRY(decode(msg_value)) AS body
    FROM product_messages
    WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), terms AS (
    SELECT unnest(regexp_extract_all(lower(replace(summary, 'İ', 'i ')), '\w+')) AS term, false AS is_tag
    FROM page_edits
    UNION ALL
    SELECT tag ->> '$', true
    FROM (SELECT unnest(json_extract(body, '$.tags[*]')) AS tag FROM objects)
    WHERE json_type(tag) = 'VARCHAR'
)
SELECT term, count(*) FILTER (NOT is_tag) AS from_edits, count(*) FILTER (is_tag) AS from_products
FROM terms
WHERE term <> ''
GROUP BY term
