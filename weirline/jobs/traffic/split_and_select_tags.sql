WITH tagged AS (
    SELECT seq, vehicles,
           if(vehicles >= 20, 'busy,', '') || if(vehicles % 2 = 0, 'even', 'odd') AS tags
    FROM traffic_counts
)
SELECT 'even' AS selection, * FROM tagged WHERE vehicles % 2 = 0
UNION ALL
SELECT 'odd_or_busy', * FROM tagged WHERE vehicles % 2 <> 0 OR vehicles >= 20
