-- The band of every reading.
SELECT seq, sensor_id, ts, vc,
       CASE WHEN vc >= 40 THEN 'alarm' WHEN vc >= 30 THEN 'warn' ELSE 'normal' END AS route
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
