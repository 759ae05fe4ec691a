-- Readings of sensor_1 whose very next reading is at level 60.
SELECT seq AS first_seq, lead(seq) OVER events AS second_seq,
       lead(ts) OVER events - ts AS gap_seconds, lead(sensor_id) OVER events AS second_sensor_id
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
WINDOW events AS (ORDER BY ts, seq)
QUALIFY sensor_id = 'sensor_1' AND lead(vc) OVER events = 60
