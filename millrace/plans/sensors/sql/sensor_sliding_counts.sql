-- Readings per sensor and ten seconds, every three seconds.
SELECT sensor_id, window_start, window_start + 10 AS window_end, count(*) AS readings
FROM (SELECT *, ts - unnest(range(10)) AS window_start FROM sensor_readings)
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND window_start % 3 = 0
GROUP BY ALL
