-- The readings of sensor_2.
SELECT sensor_id AS id, vc, ts
FROM sensor_readings
WHERE sensor_id = 'sensor_2' AND ts IS NOT NULL AND isfinite(vc)
