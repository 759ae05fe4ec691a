-- Users connected by the addresses of their failures; the least id spreads until nothing changes.
WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, ip
    FROM login_log
    WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip <> ''
), members (user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM uses
    UNION ALL
    SELECT user_id, min(offer.ring_id)
    FROM (SELECT ip, min(ring_id) AS ring_id FROM members JOIN uses USING (user_id) GROUP BY ip) offer
    JOIN uses USING (ip)
    JOIN recurring.members AS known USING (user_id)
    WHERE offer.ring_id < known.ring_id
    GROUP BY user_id
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT ip) AS ring_addresses
    FROM members JOIN uses USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, ring_id, ring_users, ring_addresses FROM members JOIN rings USING (ring_id)
