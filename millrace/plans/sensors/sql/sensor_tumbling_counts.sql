-- Readings per sensor and five seconds.
SELECT sensor_id, floor(ts / 5)::BIGINT * 5 AS window_start, window_start + 5 AS window_end,
       count(*) AS readings
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
GROUP BY sensor_id, window_start
