-- Creates without a pay in under 15 minutes, among events that came less than four hours late.
WITH accepted AS (
    SELECT *, max(least(ts, floor(arrival_ms / 1000)::BIGINT)) OVER earlier AS latest
    FROM order_log
    WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY latest IS NULL OR latest < ts + 4 * 3600
)
SELECT order_id, seq AS create_seq, ts AS create_ts, ts + 900 AS deadline_ts
FROM accepted
WINDOW later AS (
    PARTITION BY order_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
QUALIFY event_type = 'create'
    AND coalesce(min(ts) FILTER (event_type = 'pay') OVER later >= deadline_ts, true)
