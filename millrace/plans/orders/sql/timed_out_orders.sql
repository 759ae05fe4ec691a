-- Creates that no pay follows in under fifteen minutes.
SELECT order_id, seq AS create_seq, ts AS create_ts, ts + 900 AS deadline_ts
FROM order_log
WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
WINDOW later AS (PARTITION BY order_id ORDER BY ts, seq
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY event_type = 'create'
    AND (min(ts) FILTER (event_type = 'pay') OVER later < deadline_ts) IS NOT TRUE
