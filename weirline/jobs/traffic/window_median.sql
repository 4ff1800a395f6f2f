WITH centred AS (
    SELECT *, median(vehicles::DOUBLE) OVER (PARTITION BY gateway_id, window_start) AS median_vehicles
    FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start FROM traffic_counts)
    WHERE ts IS NOT NULL AND vehicles IS NOT NULL
)
SELECT gateway_id, window_start, count(*) AS readings, median_vehicles,
       count(*) FILTER (vehicles > median_vehicles) AS above_median
FROM centred
GROUP BY ALL
