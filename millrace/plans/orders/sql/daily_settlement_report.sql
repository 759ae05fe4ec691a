-- Orders per day and status, with those that a receipt confirms at all and in time.
WITH steps AS (
    SELECT *, (SELECT min(coalesce(abs(receipt.ts - step.ts), 'infinity'::DOUBLE))
               FROM receipt_log AS receipt
               WHERE receipt.tx_id = step.tx_id AND step.tx_id <> '' AND event_type = 'pay') AS distance
    FROM order_log AS step
    WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
), classified AS (
    SELECT floor(min(ts) / 86400)::BIGINT * 86400 AS day_start, min(distance) AS nearest,
           min(ts) FILTER (event_type = 'create') AS create_ts,
           min(ts) FILTER (event_type = 'pay') AS pay_ts
    FROM steps
    GROUP BY order_id
)
SELECT day_start,
       CASE WHEN pay_ts IS NULL THEN 'unpaid' WHEN create_ts IS NULL THEN 'pay_without_create'
            WHEN pay_ts - create_ts > 900 THEN 'paid_late' ELSE 'paid' END AS status,
       count(*) AS order_count, count(nearest) AS receipted, count(*) FILTER (nearest <= 5) AS timely
FROM classified
GROUP BY ALL
