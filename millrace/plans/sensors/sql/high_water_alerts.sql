-- Every reading, and whether it is above five centimetres.
SELECT seq, sensor_id, ts, vc, vc > 5 AS alerted
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
