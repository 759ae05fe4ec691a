-- The three most requested URLs per window, among requests that arrived before it closed.
WITH parsed AS (
    SELECT seq, pieces[7] AS url, epoch(moment)::BIGINT AS ts
    FROM (SELECT seq, string_split(line, ' ') AS pieces,
                 try_strptime(pieces[4], '%d/%m/%Y:%H:%M:%S') AS moment
          FROM access_log)
    WHERE url <> '' AND strftime(moment, '%d/%m/%Y:%H:%M:%S') = pieces[4]
), met AS (
    SELECT url, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM parsed
), counts AS (
    SELECT (floor(ts / 5)::BIGINT + ahead) * 5 AS window_end, url, count(*) AS requests
    FROM (SELECT *, unnest(range(1, 121)) AS ahead FROM met)
    WHERE latest IS NULL OR latest < window_end + 60
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY requests DESC, url)::INTEGER AS rank,
       url, requests
FROM counts
QUALIFY rank <= 3
