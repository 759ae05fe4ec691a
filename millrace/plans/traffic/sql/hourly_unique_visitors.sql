-- Distinct visitors per hour.
SELECT floor(ts / 3600)::BIGINT * 3600 AS window_start, window_start + 3600 AS window_end,
       count(DISTINCT user_id) AS visitors
FROM user_behavior
WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY window_start
