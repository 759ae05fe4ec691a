-- The 101st click of a user on an ad in a day.
SELECT user_id, ad_id, floor(ts / 86400)::BIGINT * 86400 AS day_start, seq AS alert_seq,
       ts AS alert_ts
FROM ad_click_log
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, day_start ORDER BY seq) = 101
