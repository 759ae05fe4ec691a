-- A sensor's first time and highest level so far, after each reading.
SELECT seq, sensor_id, first_value(ts) OVER so_far AS first_ts, max(vc) OVER so_far AS max_vc
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
WINDOW so_far AS (PARTITION BY sensor_id ORDER BY seq)
