-- Repeats of a line at most three seconds apart.
WITH gaps AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER (PARTITION BY line ORDER BY arrival_ms) AS gap
    FROM text_lines
    WHERE line IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3000) OVER (PARTITION BY line ORDER BY arrival_ms) AS session
    FROM gaps
)
SELECT line, min(arrival_ms) AS session_start_ms, max(arrival_ms) + 3000 AS session_end_ms,
       count(*) AS occurrences
FROM numbered
GROUP BY line, session
