-- App downloads per channel.
SELECT channel, count(*) AS downloads FROM app_events WHERE behavior = 'DOWNLOAD' GROUP BY channel
