-- The normal and the warn readings together.
SELECT sensor_id, ts, vc, CASE WHEN vc >= 30 THEN 'warn' ELSE 'normal' END AS route
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc) AND vc < 40
