-- Each purchase with the last click of its buyer at or before its time.
WITH clicks AS (
    SELECT user_id, ts, max(seq) AS seq, arg_max(ad_id, seq) AS ad_id
    FROM ad_click_log
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, ts
), purchases AS (
    SELECT * FROM user_behavior WHERE behavior = 'buy' AND user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT p.seq AS purchase_seq, p.user_id, p.item_id, c.seq AS click_seq, c.ad_id,
       p.ts - c.ts AS seconds_since_click
FROM purchases p ASOF LEFT JOIN clicks c ON p.user_id = c.user_id AND p.ts >= c.ts
