WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT seq, sensor_id, vehicles, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS step
    FROM traffic_counts
    WHERE sensor_id IS NOT NULL AND vehicles IS NOT NULL
), walk AS (
    SELECT *, vehicles AS baseline, seq AS baseline_seq FROM numbered WHERE step = 1
    UNION ALL
    SELECT numbered.*,
           if(abs(walk.vehicles::BIGINT - baseline) > 10, walk.vehicles, baseline),
           if(abs(walk.vehicles::BIGINT - baseline) > 10, walk.seq, baseline_seq)
    FROM walk
    JOIN numbered ON numbered.sensor_id = walk.sensor_id AND numbered.step = walk.step + 1
)
SELECT seq, sensor_id, vehicles, baseline, baseline_seq
FROM walk
WHERE abs(vehicles::BIGINT - baseline) > 10
