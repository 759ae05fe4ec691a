-- Readings per sensor and window that arrived before a three-second watermark closed it.
WITH met AS (
    SELECT *, floor(ts / 5)::BIGINT * 5 AS window_start, max(ts) OVER earlier - 3 AS watermark
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT sensor_id, window_start, count(*) AS readings
FROM met
WHERE watermark IS NULL OR watermark < window_start + 5
GROUP BY ALL
