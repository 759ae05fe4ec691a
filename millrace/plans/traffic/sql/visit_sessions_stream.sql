-- Each user's actions at most half an hour apart.
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM user_behavior
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) + 1800 AS session_end, count(*) AS actions,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS purchases
FROM numbered
GROUP BY user_id, visit
