-- Both logs in one shape.
SELECT 'order' AS side, seq, tx_id, ts, arrival_ms, order_id, event_type AS detail FROM order_log
UNION ALL
SELECT 'receipt', seq, tx_id, ts, arrival_ms, NULL, pay_channel FROM receipt_log
