-- The rows that one-to-one pairing leaves over, found by stepping through each transaction's rows.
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
SELECT side, seq, tx_id,
       CASE WHEN lead(pairs) OVER arrivals IS NULL THEN 'waiting' ELSE 'replaced' END AS reason
FROM walk
WINDOW arrivals AS (PARTITION BY tx_id ORDER BY step)
QUALIFY NOT pairs AND lead(pairs) OVER arrivals IS NOT TRUE
