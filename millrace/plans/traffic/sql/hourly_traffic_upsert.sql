-- Page views and distinct visitors per hour.
SELECT floor(ts / 3600)::BIGINT * 3600 AS window_start, count(*) AS page_views,
       count(DISTINCT user_id) AS visitors
FROM user_behavior
WHERE behavior = 'pv' AND ts IS NOT NULL
GROUP BY ALL
