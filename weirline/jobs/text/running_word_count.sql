WITH trimmed AS (
    SELECT line_no, line_text,
           -- Full Unicode lower-casing gives the dotted capital I a combining dot, a separator.
           regexp_replace(lower(replace(line_text, 'İ', 'i ')), '\W+$', '') AS body
    FROM text_lines
), tokens AS (
    SELECT line_no, generate_subscripts(parts, 1)::INT - 1 AS token_pos, unnest(parts) AS word
    FROM (SELECT *, regexp_split_to_array(body, '\W+') AS parts FROM trimmed)
    WHERE body <> '' OR line_text = ''
)
SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_no, token_pos) AS count_so_far
FROM tokens
