SELECT sensor_id, max(seq) AS last_seq, last(ts ORDER BY seq) AS last_ts,
       last(vehicles ORDER BY seq) AS last_vehicles, count(*) AS readings,
       coalesce(sum(vehicles), 0)::BIGINT AS vehicle_sum, max(vehicles) AS peak_vehicles
FROM traffic_counts
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
