WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start
    FROM traffic_counts
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vehicles IS NOT NULL
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY seq DESC) <= 4 AS stays
    FROM windowed
)
SELECT sensor_id, window_start,
       count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS evicted,
       (sum(vehicles) FILTER (stays))::BIGINT AS vehicle_sum
FROM judged
GROUP BY ALL
