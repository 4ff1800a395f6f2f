WITH objects AS MATERIALIZED (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_ts, TRY(decode(msg_value)) AS body
    FROM product_messages
    WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
)
SELECT partition_no, msg_offset,
       TRY(regexp_extract(body -> '$.id', '^-?\d+$')::BIGINT) AS product_id,
       TRY(regexp_extract(body -> '$.categoryId', '^-?\d+$')::BIGINT) AS category_id,
       if(json_type(body, '$.code') = 'VARCHAR', body ->> '$.code', NULL) AS code,
       TRY(regexp_extract(body -> '$.shopId', '^-?\d+$')::BIGINT) AS shop_id,
       if(json_type(body, '$.shopName') = 'VARCHAR', body ->> '$.shopName', NULL) AS shop_name,
       TRY(regexp_extract(body -> '$.brandId', '^-?\d+$')::BIGINT) AS brand_id,
       if(json_type(body, '$.brandName') = 'VARCHAR', body ->> '$.brandName', NULL) AS brand_name,
       if(json_type(body, '$.name') = 'VARCHAR', body ->> '$.name', NULL) AS name,
       if(json_type(body, '$.imageUrl') = 'VARCHAR', body ->> '$.imageUrl', NULL) AS image_url,
       coalesce(TRY(regexp_extract(body -> '$.status', '^-?\d+$')::INT), 0) AS status,
       coalesce(TRY(regexp_extract(body -> '$.type', '^-?\d+$')::INT), 0) AS product_type,
       CASE WHEN json_type(body, '$.tags') = 'ARRAY' THEN
           [if(json_type(tag) = 'VARCHAR', tag ->> '$', NULL) FOR tag IN json_extract(body, '$.tags[*]')]
       END AS tags,
       TRY(regexp_extract(body -> '$.price', '^-?\d+$')::BIGINT) AS price
FROM objects
