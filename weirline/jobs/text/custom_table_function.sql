WITH pieces AS (
    SELECT line_no, generate_subscripts(parts, 1)::INT AS word_no, unnest(parts) AS piece
    FROM (
        SELECT *, regexp_extract_all(line_text, '[^\pL\pM\pN]*[\pL\pM\pN]+') AS parts FROM text_lines
    )
), words AS (
    SELECT *, regexp_extract(piece, '[\pL\pM\pN]+') AS word,
           sum(length(piece)) OVER (PARTITION BY line_no ORDER BY word_no) AS end_pos
    FROM pieces
)
SELECT line_no, word_no, (end_pos - length(word))::INT AS start_pos, word
FROM words
