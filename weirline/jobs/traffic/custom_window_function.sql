WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS window_start
    FROM traffic_counts
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vehicles IS NOT NULL
), marked AS (
    SELECT *, coalesce(vehicles <= lag(vehicles) OVER by_time, true) AS opens
    FROM windowed
    WINDOW by_time AS (PARTITION BY sensor_id, window_start ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY sensor_id, window_start ORDER BY ts, seq) AS run_no
    FROM marked
), runs AS (
    SELECT sensor_id, window_start, run_no, count(*) AS run_length,
           arg_min(seq, vehicles) AS run_start_seq, max(vehicles)::BIGINT - min(vehicles) AS rise
    FROM numbered
    GROUP BY ALL
)
SELECT sensor_id, window_start, (sum(run_length) OVER whole)::BIGINT AS readings,
       run_length, run_start_seq, rise
FROM runs
WINDOW whole AS (PARTITION BY sensor_id, window_start)
QUALIFY row_number() OVER (whole ORDER BY run_length DESC, run_no) = 1
