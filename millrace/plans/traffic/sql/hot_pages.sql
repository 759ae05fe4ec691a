-- The three most requested URLs of the last ten minutes, every five seconds.
WITH parsed AS (
    SELECT seq, pieces[7] AS url, epoch(moment)::BIGINT AS ts
    FROM (SELECT seq, string_split(line, ' ') AS pieces,
                 try_strptime(pieces[4], '%d/%m/%Y:%H:%M:%S') AS moment
          FROM access_log)
    WHERE url <> '' AND strftime(moment, '%d/%m/%Y:%H:%M:%S') = pieces[4]
), counts AS (
    SELECT (floor(ts / 5)::BIGINT + ahead) * 5 AS window_end, url, count(*) AS requests
    FROM (SELECT url, ts, unnest(range(1, 121)) AS ahead FROM parsed)
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY requests DESC, url)::INTEGER AS rank,
       url, requests
FROM counts
QUALIFY rank <= 3
