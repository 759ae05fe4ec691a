-- The readings and windows that each candidate delay loses.
WITH met AS (
    SELECT *, floor(ts / 5)::BIGINT * 5 AS window_start, max(ts) OVER earlier AS watermark
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT delay_seconds, (SELECT count(*) FROM met) AS readings, count(seq) AS dropped,
       count(DISTINCT (sensor_id, window_start)) FILTER (seq IS NOT NULL) AS windows_affected
FROM (SELECT unnest([0, 1, 3, 10, 60]) AS delay_seconds)
LEFT JOIN met ON watermark - window_start - 5 >= delay_seconds
GROUP BY delay_seconds
