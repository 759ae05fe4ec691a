-- Equal lines per five seconds of arrival time, every second.
SELECT line, (floor(arrival_ms / 1000)::BIGINT - back) * 1000 AS window_start_ms,
       count(*) AS occurrences
FROM (SELECT *, unnest(range(5)) AS back FROM text_lines WHERE line IS NOT NULL)
GROUP BY ALL
