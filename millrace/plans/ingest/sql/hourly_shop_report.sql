-- Traffic, clicks, login alerts and payments of every hour that any of the shop's logs covers.
WITH events AS (
    SELECT floor(ts / 3600)::BIGINT * 3600 AS hour_start, *
    FROM (
        SELECT ts, behavior = 'pv' AS is_view, user_id, item_id FROM user_behavior
        UNION ALL BY NAME
        SELECT ts, true AS is_click FROM ad_click_log
        UNION ALL BY NAME
        SELECT ts, event_type = 'fail' AND user_id IS NOT NULL
                   AND abs(ts - lag(ts) OVER (PARTITION BY user_id, event_type ORDER BY seq)) <= 2
                   AS is_alert
        FROM login_log
        WHERE ts IS NOT NULL
        UNION ALL BY NAME
        SELECT ts, tx_id <> '' AS is_payment, tx_id IN (SELECT tx_id FROM receipt_log) AS has_receipt
        FROM order_log
        UNION ALL BY NAME
        SELECT ts FROM receipt_log
    )
    WHERE ts IS NOT NULL
), items AS (
    SELECT hour_start, item_id, count(*) AS views
    FROM events
    WHERE is_view AND item_id IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start, count(*) FILTER (is_view) AS page_views,
       count(DISTINCT user_id) FILTER (is_view) AS visitors,
       coalesce((SELECT list(item_id ORDER BY views DESC, item_id)[:3] FROM items
                 WHERE items.hour_start = events.hour_start), []) AS top_items,
       count(is_click) AS ad_clicks, count(*) FILTER (is_alert) AS login_alerts,
       count(*) FILTER (is_payment) AS payments,
       count(*) FILTER (is_payment AND has_receipt) AS receipted
FROM events
GROUP BY hour_start
