-- The three most clicked ads of each province per sliding hour.
WITH counts AS (
    SELECT (floor(ts / 300)::BIGINT + ahead) * 300 AS window_end, province, ad_id,
           count(*) AS click_count
    FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM ad_click_log)
    WHERE province IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT window_end, province, row_number() OVER ranking::INTEGER AS rank, ad_id, click_count
FROM counts
WINDOW ranking AS (PARTITION BY window_end, province ORDER BY click_count DESC, ad_id)
QUALIFY rank <= 3
