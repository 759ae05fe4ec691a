-- The status and the typed fields of every line of the shop's feeds.
WITH layouts (feed, names) AS (
    VALUES ('behavior', ['user_id', 'item_id', 'category_id', 'behavior', 'ts']),
           ('ad_click', ['user_id', 'ad_id', 'province', 'city', 'ts']),
           ('login', ['user_id', 'ip', 'event_type', 'ts']),
           ('order', ['order_id', 'event_type', 'tx_id', 'ts']),
           ('receipt', ['tx_id', 'pay_channel', 'ts'])
), split AS (
    SELECT seq, feed, names, string_split(line, ',') AS pieces,
           [pieces[i] FOR i IN range(1, len(names) + 1)
            IF names[i] IN ('user_id', 'item_id', 'category_id', 'ad_id', 'order_id', 'ts')] AS numbers
    FROM feed_lines LEFT JOIN layouts USING (feed)
), judged AS (
    SELECT *,
           CASE WHEN names IS NULL THEN 'unknown_feed'
                WHEN pieces IS NULL OR len(pieces) < len(names) THEN 'too_few_fields'
                WHEN len([n FOR n IN numbers IF NOT regexp_full_match(n, '[+-]?[0-9]+')
                          OR try_cast(n AS BIGINT) IS NULL]) > 0 THEN 'bad_number'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN map(names, pieces[:len(names)]) END AS field
    FROM split
)
SELECT seq, feed, status, field['user_id']::BIGINT AS user_id, field['item_id']::BIGINT AS item_id,
       field['category_id']::BIGINT AS category_id, field['behavior'] AS behavior,
       field['ad_id']::BIGINT AS ad_id, field['province'] AS province, field['city'] AS city,
       field['ip'] AS ip, field['order_id']::BIGINT AS order_id, field['event_type'] AS event_type,
       field['tx_id'] AS tx_id, field['pay_channel'] AS pay_channel, field['ts']::BIGINT AS ts
FROM judged
