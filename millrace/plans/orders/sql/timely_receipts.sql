-- Payments and receipts of one transaction at most five seconds apart.
SELECT tx_id, payment.seq AS order_seq, order_id, payment.ts AS order_ts,
       receipt.seq AS receipt_seq, pay_channel, receipt.ts AS receipt_ts
FROM order_log AS payment JOIN receipt_log AS receipt USING (tx_id)
WHERE tx_id <> '' AND abs(payment.ts - receipt.ts) <= 5
