-- The site's page views so far, after each one.
SELECT seq, count(*) OVER (ORDER BY seq) AS page_views
FROM user_behavior
WHERE behavior = 'pv'
