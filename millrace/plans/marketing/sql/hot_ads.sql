-- The three most clicked pairs of province and ad of the last hour, every five minutes.
WITH counts AS (
    SELECT (floor(ts / 300)::BIGINT + ahead) * 300 AS window_end, province, ad_id,
           count(*) AS click_count
    FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM ad_click_log)
    WHERE province IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT window_end, (row_number() OVER best)::INTEGER AS rank, province, ad_id, click_count
FROM counts
WINDOW best AS (PARTITION BY window_end ORDER BY click_count DESC, province, ad_id)
QUALIFY rank <= 3
