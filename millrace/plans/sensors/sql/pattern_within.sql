-- Readings of sensor_1 that it follows up in under three seconds.
SELECT seq AS first_seq, lead(seq) OVER events AS second_seq, lead(ts) OVER events - ts AS gap_seconds
FROM sensor_readings
WHERE sensor_id = 'sensor_1' AND ts IS NOT NULL AND isfinite(vc)
WINDOW events AS (ORDER BY ts, seq)
QUALIFY gap_seconds < 3
