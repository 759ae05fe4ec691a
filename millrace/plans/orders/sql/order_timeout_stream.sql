-- The notices that stand once every event has arrived and every deadline has passed.
WITH times AS (
    SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
           min(ts) FILTER (event_type = 'pay') AS pay_ts
    FROM order_log
    WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
    GROUP BY order_id
)
SELECT order_id, 'paid' AS notice, pay_ts AS notice_ts FROM times WHERE pay_ts - create_ts <= 900
UNION ALL
SELECT order_id, 'unpaid', create_ts + 900 FROM times WHERE pay_ts IS NULL OR pay_ts - create_ts > 900
UNION ALL
SELECT order_id, 'paid_late', pay_ts FROM times WHERE pay_ts - create_ts > 900
UNION ALL
SELECT order_id, 'pay_without_create', pay_ts + 900 FROM times WHERE create_ts IS NULL
