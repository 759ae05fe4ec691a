-- The rows of the loaded table.
SELECT sensor_id AS id, ts, vc
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
