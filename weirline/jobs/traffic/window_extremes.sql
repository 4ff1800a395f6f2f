SELECT gateway_id, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       sum(vehicles)::BIGINT AS vehicle_sum,
       min(vehicles) AS min_vehicles,
       first(seq ORDER BY vehicles, seq) AS min_seq,
       first(sensor_id ORDER BY vehicles, seq) AS min_sensor_id,
       max(vehicles) AS max_vehicles,
       first(seq ORDER BY vehicles DESC, seq) AS max_seq,
       first(sensor_id ORDER BY vehicles DESC, seq) AS max_sensor_id
FROM traffic_counts
WHERE ts IS NOT NULL AND vehicles IS NOT NULL
GROUP BY ALL
