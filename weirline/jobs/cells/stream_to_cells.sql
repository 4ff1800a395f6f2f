WITH timed AS (
    SELECT *, epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, received_at)) AS millis FROM text_lines
)
SELECT lpad(hex(millis), 16, '0') || lpad(hex(line_no), 16, '0') AS row_key_hex,
       'info_stream' AS col_family, 'test' AS qualifier, line_text AS value_text
FROM timed
WHERE line_text IS NOT NULL
