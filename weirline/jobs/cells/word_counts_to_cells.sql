WITH words AS (
    SELECT unnest(regexp_extract_all(lower(replace(line_text, 'İ', 'i ')), '\w+')) AS word
    FROM text_lines
)
SELECT word AS row_key, 'info_sink' AS col_family, 'bar_sink' AS qualifier,
       count(*)::VARCHAR AS cell_value
FROM words
GROUP BY word
