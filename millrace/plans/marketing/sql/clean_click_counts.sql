-- Clicks under the daily cap per user and ad in the last hour, every five minutes.
WITH passed AS (
    SELECT *
    FROM ad_click_log
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, floor(ts / 86400) ORDER BY seq) <= 100
)
SELECT (floor(ts / 300)::BIGINT + ahead) * 300 AS window_end, user_id, ad_id,
       count(*) AS click_count
FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM passed)
GROUP BY ALL
