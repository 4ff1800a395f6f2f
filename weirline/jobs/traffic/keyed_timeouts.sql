WITH timers AS (
    SELECT sensor_id, received_at AS last_seen, received_at + INTERVAL 60 SECOND AS alert_at,
           lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS next_seen,
           max(received_at) OVER () AS clock
    FROM traffic_counts
)
SELECT sensor_id, last_seen, alert_at
FROM timers
WHERE sensor_id IS NOT NULL AND coalesce(next_seen, clock) > alert_at
