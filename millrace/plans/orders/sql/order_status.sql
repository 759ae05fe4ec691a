-- How every order ended.
SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
       min(ts) FILTER (event_type = 'pay') AS pay_ts,
       CASE WHEN pay_ts IS NULL THEN 'unpaid' WHEN create_ts IS NULL THEN 'pay_without_create'
            WHEN pay_ts - create_ts > 900 THEN 'paid_late' ELSE 'paid' END AS status
FROM order_log
WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
GROUP BY order_id
