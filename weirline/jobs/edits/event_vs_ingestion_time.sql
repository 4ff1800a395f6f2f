WITH minutes AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS happened,
           time_bucket(INTERVAL 1 MINUTE, received_at) AS arrived
    FROM page_edits
), by_event AS (
    SELECT happened AS minute_start, count(*) AS edits, count(*) FILTER (happened = arrived) AS agreed
    FROM minutes
    WHERE happened IS NOT NULL
    GROUP BY ALL
), by_arrival AS (
    SELECT arrived AS minute_start, count(*) AS edits FROM minutes GROUP BY ALL
)
SELECT minute_start, coalesce(by_event.edits, 0) AS by_event_time,
       coalesce(by_arrival.edits, 0) AS by_ingestion_time, coalesce(agreed, 0) AS by_both
FROM by_event
FULL JOIN by_arrival USING (minute_start)
