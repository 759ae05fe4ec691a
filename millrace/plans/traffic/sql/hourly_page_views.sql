-- Page views per hour.
SELECT floor(ts / 3600)::BIGINT * 3600 AS window_start, window_start + 3600 AS window_end,
       count(*) AS page_views
FROM user_behavior
WHERE behavior = 'pv' AND ts IS NOT NULL
GROUP BY window_start
