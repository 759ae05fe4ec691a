-- Readings more than ten centimetres from their sensor's reading before.
SELECT seq, sensor_id, ts, vc, lag(vc) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS previous_vc
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
QUALIFY abs(vc - previous_vc) > 10
