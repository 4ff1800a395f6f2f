WITH seen AS (
    SELECT *, max(msg_ts) OVER earlier AS prior_max_ts
    FROM (SELECT DISTINCT partition_no, msg_offset, msg_ts FROM metric_messages)
    WINDOW earlier AS (
        PARTITION BY partition_no ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *, coalesce(msg_ts < prior_max_ts, false) AS is_violation,
       if(msg_ts < prior_max_ts, (epoch_us(prior_max_ts) - epoch_us(msg_ts)) // 1000, 0) AS behind_ms
FROM seen
