WITH timed AS (
    SELECT seq, gateway_id, ts, date_trunc('minute', ts) AS window_start
    FROM traffic_counts WHERE ts IS NOT NULL
), passings AS (
    SELECT window_start, gateway_id,
        (SELECT min(seq) FROM timed
         WHERE timed.gateway_id = gateways.gateway_id
           AND timed.ts >= windows.window_start + INTERVAL 70 SECOND) AS seq
    FROM (SELECT DISTINCT window_start FROM timed) windows,
        (SELECT DISTINCT gateway_id FROM timed) gateways
), closings AS (
    SELECT window_start, seq AS closing_seq, gateway_id AS slowest_gateway_id
    FROM passings
    QUALIFY row_number() OVER (
        PARTITION BY window_start ORDER BY seq DESC NULLS FIRST, gateway_id DESC) = 1
)
SELECT window_start, closing_seq, slowest_gateway_id, count(*) AS readings,
    count(*) FILTER (seq > closing_seq) AS late_readings
FROM timed JOIN closings USING (window_start)
GROUP BY ALL
