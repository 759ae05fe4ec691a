-- Payments and receipts at most five seconds apart, and the rows that have no such partner.
SELECT coalesce(payment.tx_id, receipt.tx_id) AS tx_id, payment.seq AS order_seq,
       receipt.seq AS receipt_seq,
       CASE WHEN receipt_seq IS NULL THEN 'order_only' WHEN order_seq IS NULL THEN 'receipt_only'
            ELSE 'matched' END AS outcome
FROM (SELECT * FROM order_log WHERE tx_id <> '' AND ts IS NOT NULL) AS payment
FULL JOIN (SELECT * FROM receipt_log WHERE tx_id <> '' AND ts IS NOT NULL) AS receipt
       ON payment.tx_id = receipt.tx_id AND abs(payment.ts - receipt.ts) <= 5
