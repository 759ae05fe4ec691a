-- The site's distinct visitors so far, after each view.
SELECT seq, count(DISTINCT user_id) OVER (ORDER BY seq) AS visitors
FROM user_behavior
WHERE behavior = 'pv' AND user_id IS NOT NULL
