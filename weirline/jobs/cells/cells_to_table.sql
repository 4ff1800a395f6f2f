WITH latest AS (
    SELECT row_key, [col_family, qualifier] AS cell, arg_max(cell_value, seq) AS content
    FROM wide_cells
    GROUP BY ALL
), decoded AS (
    SELECT row_key, cell IN (['info', 'bar'], ['info', 'city'], ['stats', 'visits']) AS mapped,
           if(cell = ['info', 'bar'], TRY(decode(content)), NULL) AS bar,
           if(cell = ['info', 'city'], TRY(decode(content)), NULL) AS city,
           CASE WHEN cell = ['stats', 'visits'] AND octet_length(content) = 8
                THEN ('0x' || hex(content))::UBIGINT::HUGEINT END AS bits
    FROM latest
)
SELECT hex(row_key) AS row_key_hex, max(bar) AS bar, max(city) AS city,
       max(if(bits < 1::HUGEINT << 63, bits, bits - (1::HUGEINT << 64)))::BIGINT AS visits,
       count(*) FILTER (mapped) - count(bar) - count(city) - count(bits) AS unfit_cells,
       count(*) FILTER (NOT mapped) AS other_cells
FROM decoded
GROUP BY row_key
