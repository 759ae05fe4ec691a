-- Every reading of sensor_1.
SELECT seq, 'begin' AS step, ts, vc
FROM sensor_readings
WHERE sensor_id = 'sensor_1' AND ts IS NOT NULL AND isfinite(vc)
