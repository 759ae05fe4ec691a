-- Users with capped ads or login alerts per day, and their purchases.
WITH evidence AS (
    SELECT user_id, floor(ts / 86400) AS day, 'cap' AS kind
    FROM ad_click_log
    WHERE ad_id IS NOT NULL
    GROUP BY user_id, day, ad_id
    HAVING count(*) > 100
    UNION ALL
    SELECT user_id, floor(ts / 86400), 'login'
    FROM login_log
    WHERE ts IS NOT NULL
    WINDOW attempts AS (PARTITION BY user_id ORDER BY ts, seq)
    QUALIFY event_type = 'fail' AND lag(event_type) OVER attempts = 'fail'
        AND ts - lag(ts) OVER attempts < 2
    UNION ALL
    SELECT user_id, floor(ts / 86400), 'buy' FROM user_behavior WHERE behavior = 'buy'
)
SELECT user_id, day::BIGINT * 86400 AS day_start, count(*) FILTER (kind = 'cap') AS capped_ads,
       count(*) FILTER (kind = 'login') AS login_alerts, count(*) FILTER (kind = 'buy') AS purchases
FROM evidence
WHERE user_id IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
HAVING capped_ads + login_alerts > 0
