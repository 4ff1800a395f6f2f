SELECT 'reading' AS side, seq AS source_seq, sensor_id, ts AS event_time, vehicles AS amount,
       'reading : ' || coalesce(vehicles::VARCHAR, 'unknown') AS label
FROM traffic_counts
UNION ALL
SELECT 'limit', rule_seq, sensor_id, effective_at, max_vehicles,
       'limit : ' || coalesce(max_vehicles::VARCHAR, 'lifted')
FROM sensor_limits
