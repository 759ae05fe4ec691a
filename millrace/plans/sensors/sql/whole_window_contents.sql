-- All levels per sensor and five seconds, in time order.
SELECT sensor_id, floor(ts / 5)::BIGINT * 5 AS window_start, window_start + 5 AS window_end,
       count(*) AS readings, list(vc ORDER BY ts, seq) AS levels
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
GROUP BY sensor_id, window_start
