WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start
    FROM traffic_counts
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vehicles IS NOT NULL
)
SELECT sensor_id, window_start, row_number() OVER arrival // 3 AS report_no, seq,
       (sum(vehicles) OVER arrival)::BIGINT AS sum_so_far,
       (sum(vehicles) OVER (arrival ROWS 2 PRECEDING))::BIGINT AS sum_since_last
FROM windowed
WINDOW arrival AS (PARTITION BY sensor_id, window_start ORDER BY seq)
QUALIFY row_number() OVER arrival % 3 = 0
