WITH lines AS (
    SELECT unnest(array_pop_back(regexp_split_to_array(line_text || chr(10), '\r\n|\r|\n'))) AS line_text
    FROM text_lines
)
SELECT line_text, count(*) AS copies, length(line_text)::INT AS chars
FROM lines
GROUP BY line_text
