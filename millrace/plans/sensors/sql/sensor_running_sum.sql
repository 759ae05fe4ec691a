-- The sum of a sensor's levels so far, after each reading.
SELECT seq, sensor_id, sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq) AS total_vc
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
