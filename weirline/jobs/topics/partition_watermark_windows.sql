WITH progressed AS (
    SELECT *, max(msg_ts) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS progress
    FROM (SELECT DISTINCT partition_no, msg_offset, msg_ts FROM metric_messages)
), arrivals AS MATERIALIZED (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, msg_ts) AS window_start,
           row_number() OVER (ORDER BY progress, partition_no, msg_offset) AS arrival
    FROM progressed
), passings AS (
    SELECT windows.window_start, partition_no, min(arrival) AS passed_at
    FROM (SELECT DISTINCT window_start FROM arrivals) AS windows
    JOIN arrivals ON progress >= windows.window_start + INTERVAL 1 MINUTE
    GROUP BY ALL
), closings AS (
    SELECT window_start, max(passed_at) AS closed_at
    FROM passings
    GROUP BY window_start
    HAVING count(*) = (SELECT count(DISTINCT partition_no) FROM arrivals)
)
SELECT window_start, count(*) FILTER (closed_at IS NULL OR arrival <= closed_at) AS on_time,
       count(*) FILTER (arrival > closed_at) AS late, closed_at IS NOT NULL AS closed
FROM arrivals
LEFT JOIN closings USING (window_start)
GROUP BY window_start, closed_at
