SELECT sensor_id, row_number() OVER last_four // 3 AS report_no, seq,
       (count(*) OVER last_four)::INT AS readings,
       (sum(vehicles) OVER last_four)::BIGINT AS vehicle_sum
FROM traffic_counts
WHERE sensor_id IS NOT NULL AND vehicles IS NOT NULL
WINDOW last_four AS (PARTITION BY sensor_id ORDER BY seq ROWS 3 PRECEDING)
QUALIFY row_number() OVER last_four % 3 = 0
