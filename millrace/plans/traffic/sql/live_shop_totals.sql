-- The running page views, distinct visitors and regional ad clicks after every event.
WITH views AS (
    SELECT seq, user_id, seq = min(seq) OVER (PARTITION BY user_id) AS is_first
    FROM user_behavior
    WHERE behavior = 'pv'
)
SELECT 'ad_clicks' AS measure, seq, province, city, ad_id,
       row_number() OVER (PARTITION BY province, city, ad_id ORDER BY seq) AS total
FROM ad_click_log
UNION ALL
SELECT 'page_views', seq, NULL, NULL, NULL, row_number() OVER (ORDER BY seq) FROM views
UNION ALL
SELECT 'visitors', seq, NULL, NULL, NULL, count(*) FILTER (is_first) OVER (ORDER BY seq)
FROM views
WHERE user_id IS NOT NULL
