WITH trimmed AS (
    SELECT *, rtrim(regexp_replace(line_text, '[\t\n\v\f\r]', ' ', 'g'), ' ') AS body
    FROM text_lines
), tokens AS (
    SELECT received_at, unnest(string_split(body, ' ')) AS word
    FROM trimmed
    WHERE body <> '' OR line_text = ''
), windowed AS (
    SELECT time_bucket(INTERVAL 1 SECOND, received_at) - to_seconds(unnest(range(5))) AS window_start,
           word
    FROM tokens
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS word_count
FROM windowed
GROUP BY window_start, word
