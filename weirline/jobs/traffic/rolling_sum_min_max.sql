SELECT seq, sensor_id, first(gateway_id) OVER so_far AS first_gateway_id,
       (sum(vehicles) OVER so_far)::BIGINT AS running_sum,
       min(vehicles) OVER so_far AS running_min, max(vehicles) OVER so_far AS running_max
FROM traffic_counts
WHERE sensor_id IS NOT NULL AND vehicles IS NOT NULL
WINDOW so_far AS (PARTITION BY sensor_id ORDER BY seq)
