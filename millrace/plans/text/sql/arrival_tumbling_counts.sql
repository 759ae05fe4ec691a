-- Equal lines per eight seconds of arrival time.
SELECT line, floor(arrival_ms / 8000)::BIGINT * 8000 AS window_start_ms, count(*) AS occurrences
FROM text_lines
WHERE line IS NOT NULL
GROUP BY ALL
