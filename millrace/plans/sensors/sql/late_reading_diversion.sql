-- The readings that arrived after their window's two seconds of grace.
WITH met AS (
    SELECT *, floor(ts / 5)::BIGINT * 5 AS window_start, max(ts) OVER earlier - 3 AS watermark
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, sensor_id, ts, window_start, watermark AS watermark_ts
FROM met
WHERE watermark >= window_start + 7
