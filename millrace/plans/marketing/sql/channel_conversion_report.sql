-- Per channel of a user's first download, what its users did from then on.
WITH acquired AS (
    SELECT user_id, channel, ts_ms AS since
    FROM app_events
    WHERE behavior = 'DOWNLOAD' AND user_id IS NOT NULL AND ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) = 1
), followed AS (
    SELECT channel,
           (SELECT list(behavior) FROM app_events e
            WHERE e.user_id = a.user_id AND ts_ms >= since) AS did,
           (SELECT count(*) FROM user_behavior b
            WHERE b.user_id = a.user_id AND behavior = 'buy' AND 1000 * ts >= since) AS bought
    FROM acquired a
)
SELECT channel, count(*) AS users, count(*) FILTER (list_contains(did, 'INSTALL')) AS installed,
       count(*) FILTER (list_contains(did, 'UNINSTALL')) AS uninstalled,
       count(*) FILTER (bought > 0) AS buyers, sum(bought)::BIGINT AS purchases
FROM followed
GROUP BY channel
