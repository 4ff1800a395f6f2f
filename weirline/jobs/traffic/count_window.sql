WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) + 2) // 3 AS window_no
    FROM traffic_counts
    WHERE sensor_id IS NOT NULL AND vehicles IS NOT NULL
)
SELECT sensor_id, window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(vehicles)::BIGINT AS vehicle_sum
FROM numbered
GROUP BY ALL
HAVING count(*) = 3
