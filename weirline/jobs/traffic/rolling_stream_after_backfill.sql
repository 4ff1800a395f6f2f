WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER so_far AS step, sum(vehicles) OVER so_far AS vehicle_sum,
           min({'vehicles': vehicles, 'seq': seq, 'ts': ts}) OVER so_far AS low,
           max({'vehicles': vehicles, 'earliness': ~seq, 'seq': seq, 'ts': ts}) OVER so_far AS high
    FROM traffic_counts
    WHERE sensor_id IS NOT NULL AND vehicles IS NOT NULL
    WINDOW so_far AS (PARTITION BY sensor_id ORDER BY seq)
), walk AS (
    SELECT sensor_id, step, vehicles::BIGINT AS blended FROM numbered WHERE step = 1
    UNION ALL
    SELECT later.sensor_id, later.step, trunc((blended + vehicles) / 2)::BIGINT
    FROM walk
    JOIN numbered AS later ON later.sensor_id = walk.sensor_id AND later.step = walk.step + 1
)
SELECT seq, sensor_id, vehicle_sum::BIGINT AS vehicle_sum,
       low.vehicles AS min_vehicles, low.seq AS min_seq, low.ts AS min_ts,
       high.vehicles AS max_vehicles, high.seq AS max_seq, high.ts AS max_ts, blended
FROM numbered
JOIN walk USING (sensor_id, step)
WHERE seq >= (SELECT min(seq) FROM numbered WHERE received_at >= '2024-05-17 23:00:00+00')
