-- Creates whose next pay comes in under fifteen minutes.
SELECT order_id, seq AS create_seq,
       first_value(CASE WHEN event_type = 'pay' THEN seq END IGNORE NULLS) OVER later AS pay_seq,
       ts AS create_ts, min(ts) FILTER (event_type = 'pay') OVER later AS pay_ts,
       pay_ts - ts AS seconds_to_pay
FROM order_log
WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
WINDOW later AS (PARTITION BY order_id ORDER BY ts, seq
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY event_type = 'create' AND seconds_to_pay < 900
