WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, ts) - to_seconds(unnest([0, 30])) AS window_start
    FROM traffic_counts
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vehicles IS NOT NULL
)
SELECT sensor_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS readings, sum(vehicles)::BIGINT AS vehicle_sum
FROM windowed
GROUP BY sensor_id, window_start
