SELECT seq, sensor_id, window_start, row_number() OVER arrivals // 3 AS report_no,
       count(*) OVER held AS readings, (sum(vehicles) OVER held)::BIGINT AS vehicle_sum,
       (sum(vehicles) OVER arrivals)::BIGINT AS sum_so_far
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start FROM traffic_counts)
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vehicles IS NOT NULL
WINDOW arrivals AS (PARTITION BY sensor_id, window_start ORDER BY seq),
       held AS (PARTITION BY sensor_id, window_start ORDER BY seq ROWS 6 PRECEDING)
QUALIFY row_number() OVER arrivals % 3 = 0
