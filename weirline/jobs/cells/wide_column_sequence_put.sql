SELECT partition_no || ':' || (row_number() OVER shard - 1) AS row_key,
       'hello' AS col_family, 'record' AS qualifier, hex(msg_value) AS value_hex
FROM (SELECT DISTINCT * FROM user_messages WHERE msg_value IS NOT NULL)
WINDOW shard AS (PARTITION BY partition_no ORDER BY msg_offset)
