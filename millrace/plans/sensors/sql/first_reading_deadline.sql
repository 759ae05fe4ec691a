-- One second after the time of each sensor's first reading to arrive.
SELECT sensor_id, min(seq) AS first_seq, arg_min(ts, seq) + 1 AS deadline_ts
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
GROUP BY sensor_id
