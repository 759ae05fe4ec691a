-- The latest time that had arrived before each reading.
WITH met AS (
    SELECT *, floor(ts / 5)::BIGINT * 5 AS window_start, max(ts) OVER earlier AS watermark
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, sensor_id, ts, watermark AS watermark_ts, greatest(watermark - ts, 0) AS behind_seconds,
       coalesce(watermark >= window_start + 5, false) AS window_closed
FROM met
