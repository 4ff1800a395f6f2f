WITH rules AS (
    SELECT *
    FROM sensor_limits
    QUALIFY rule_seq = max(rule_seq) OVER (PARTITION BY sensor_id, effective_at)
), ruled AS MATERIALIZED (
    SELECT reading.*, rule_seq, max_vehicles
    FROM traffic_counts AS reading
    ASOF JOIN rules ON reading.sensor_id = rules.sensor_id AND received_at >= effective_at
)
SELECT seq, sensor_id, vehicles, rule_seq, max_vehicles,
       row_number() OVER (PARTITION BY rule_seq ORDER BY received_at, seq) AS breach_no
FROM ruled
WHERE vehicles > max_vehicles
