-- One-to-one pairs, found by stepping through each transaction's rows.
WITH RECURSIVE feed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY arrival_ms, side, seq) AS step
    FROM (SELECT 'order' AS side, * FROM order_log
          UNION ALL BY NAME
          SELECT 'receipt' AS side, * FROM receipt_log)
    WHERE tx_id <> ''
), walk AS (
    SELECT *, false AS pairs FROM feed WHERE step = 1
    UNION ALL
    SELECT feed.*, NOT walk.pairs AND walk.side <> feed.side
    FROM walk JOIN feed ON feed.tx_id = walk.tx_id AND feed.step = walk.step + 1
)
SELECT tx_id, max(seq) FILTER (side = 'order') AS order_seq, max(order_id) AS order_id,
       max(seq) FILTER (side = 'receipt') AS receipt_seq, max(pay_channel) AS pay_channel
FROM walk
GROUP BY tx_id, step - pairs::INTEGER
HAVING count(*) = 2
