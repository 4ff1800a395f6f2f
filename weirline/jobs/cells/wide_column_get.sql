SELECT username, col_family, qualifier, max(seq) AS seq, hex(arg_max(cell_value, seq)) AS value_hex
FROM wide_cells
JOIN (SELECT DISTINCT username FROM user_accounts) ON row_key = encode(username)
GROUP BY ALL
