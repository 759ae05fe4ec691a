-- Kept and dropped readings under a watermark that moves every three seconds of arrival time.
WITH met AS (
    SELECT *, floor(ts / 5)::BIGINT * 5 AS window_start,
           max(ts) OVER (ORDER BY floor(arrival_ms / 3000)
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
)
SELECT sensor_id, window_start,
       count(*) FILTER (watermark IS NULL OR watermark < window_start + 5) AS readings,
       count(*) FILTER (watermark >= window_start + 5) AS dropped
FROM met
GROUP BY ALL
