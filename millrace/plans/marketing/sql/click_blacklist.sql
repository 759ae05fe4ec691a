-- Every click's number within its user, ad and day, and what the cap of 100 does to it.
SELECT seq, user_id, ad_id, ts,
       row_number() OVER (PARTITION BY user_id, ad_id, floor(ts / 86400) ORDER BY seq) AS click_no,
       CASE WHEN click_no <= 100 THEN 'passed' WHEN click_no = 101 THEN 'alert'
            ELSE 'dropped' END AS status
FROM ad_click_log
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
