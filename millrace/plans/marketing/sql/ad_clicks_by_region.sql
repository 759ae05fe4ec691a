-- The clicks so far on an ad in a province and city, after each one.
SELECT seq, province, city, ad_id,
       count(*) OVER (PARTITION BY province, city, ad_id ORDER BY seq) AS click_count
FROM ad_click_log
