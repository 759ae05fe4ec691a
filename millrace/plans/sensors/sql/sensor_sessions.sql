-- Each sensor's readings at most three seconds apart.
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS gap
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY sensor_id ORDER BY ts) AS session
    FROM gaps
)
SELECT sensor_id, min(ts) AS session_start, max(ts) + 3 AS session_end, count(*) AS readings
FROM numbered
GROUP BY sensor_id, session
