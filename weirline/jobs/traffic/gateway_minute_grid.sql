WITH minutes AS (
    SELECT gateway_id, time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
           minute(received_at AT TIME ZONE 'UTC')::INT AS minute_no, count(*) AS arrivals
    FROM traffic_counts
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(60))::INT AS minute_no
    FROM (SELECT DISTINCT gateway_id, hour_start FROM minutes)
)
SELECT gateway_id, hour_start, minute_no, coalesce(arrivals, 0) AS readings
FROM grid
LEFT JOIN minutes USING (gateway_id, hour_start, minute_no)
