-- Each window's count without and with its diverted readings.
WITH met AS (
    SELECT *, floor(ts / 5)::BIGINT * 5 AS window_start, max(ts) OVER earlier - 3 AS watermark
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT sensor_id, window_start,
       count(*) FILTER (watermark IS NULL OR watermark < window_start + 7) AS published,
       count(*) AS readings,
       CASE published WHEN 0 THEN 'inserted' WHEN readings THEN 'unchanged'
            ELSE 'updated' END AS action
FROM met
GROUP BY sensor_id, window_start
