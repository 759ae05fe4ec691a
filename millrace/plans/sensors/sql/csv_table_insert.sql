-- The rows of the file table after one insert.
SELECT sensor_id AS id, ts AS timestamp, vc
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
