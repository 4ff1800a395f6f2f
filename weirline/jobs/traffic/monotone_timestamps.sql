SELECT seq, gateway_id, ts, max(ts) OVER so_far AS repaired_ts,
       max(ts) OVER so_far - INTERVAL 5 SECOND AS watermark_ts
FROM traffic_counts
WINDOW so_far AS (PARTITION BY gateway_id ORDER BY seq)
