-- Views per category, and those followed by a cart and a purchase within the hour.
WITH buys AS (
    SELECT *, min(ts) FILTER (behavior = 'buy') OVER later AS buy_ts
    FROM user_behavior
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
    WINDOW later AS (PARTITION BY user_id, item_id ORDER BY ts, seq
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), carts AS (
    SELECT behavior, category_id, ts,
           min(ts) FILTER (behavior = 'cart') OVER onwards AS cart_ts,
           min(buy_ts) FILTER (behavior = 'cart') OVER onwards AS purchase_ts
    FROM buys
    WINDOW onwards AS (PARTITION BY user_id, item_id ORDER BY ts, seq
                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT category_id, count(*) AS views, count(*) FILTER (cart_ts - ts < 3600) AS carted,
       count(*) FILTER (purchase_ts - ts < 3600) AS bought
FROM carts
WHERE behavior = 'pv'
GROUP BY category_id
