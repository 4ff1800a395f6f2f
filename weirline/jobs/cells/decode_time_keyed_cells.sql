WITH latest AS (
    SELECT ('0x' || hex(row_key))::UBIGINT::HUGEINT AS bits, arg_max(cell_value, seq) AS content
    FROM wide_cells
    WHERE col_family = 'feed' AND qualifier = 'reading' AND octet_length(row_key) = 8
    GROUP BY row_key
), signed AS (
    SELECT if(bits < 1::HUGEINT << 63, bits, bits - (1::HUGEINT << 64))::BIGINT AS epoch_ms,
           TRY(decode(content)) AS spelled
    FROM latest
)
SELECT epoch_ms, make_timestamptz(epoch_ms * 1000) AS cell_time,
       make_timestamp(epoch_ms * 1000)::DATE AS cell_date,
       CASE WHEN regexp_full_match(spelled, '-?[0-9]+(\.[0-9]+)?') THEN spelled::DOUBLE END AS reading
FROM signed
WHERE epoch_ms BETWEEN -62135596800000 AND 253402300799999
