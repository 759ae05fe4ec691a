-- The three most viewed items of the last hour, every five minutes.
WITH counts AS (
    SELECT (floor(ts / 300)::BIGINT + ahead) * 300 AS window_end, item_id, count(*) AS views
    FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM user_behavior)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id)::INTEGER AS rank,
       item_id, views
FROM counts
QUALIFY rank <= 3
