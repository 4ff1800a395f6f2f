WITH rules AS (
    SELECT *
    FROM sensor_limits
    QUALIFY rule_seq = max(rule_seq) OVER (PARTITION BY sensor_id, effective_at)
)
SELECT seq, reading.sensor_id, ts, vehicles, rule_seq, max_vehicles,
       coalesce(vehicles > max_vehicles, false) AS over_limit
FROM traffic_counts AS reading
ASOF LEFT JOIN rules ON reading.sensor_id = rules.sensor_id AND ts >= effective_at
