WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start
    FROM traffic_counts
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vehicles IS NOT NULL
), ended AS (
    SELECT *, arg_max(vehicles, seq) OVER (PARTITION BY sensor_id, window_start) AS last_vehicles
    FROM windowed
), judged AS (
    SELECT *, abs(vehicles::BIGINT - last_vehicles) < 5 AS stays FROM ended
)
SELECT sensor_id, window_start, last_vehicles,
       count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS evicted,
       (sum(vehicles) FILTER (stays))::BIGINT AS vehicle_sum
FROM judged
GROUP BY ALL
