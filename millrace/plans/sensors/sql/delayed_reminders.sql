-- One reminder per sensor and moment, five seconds after an arrival.
SELECT DISTINCT sensor_id, arrival_ms + 5000 AS due_ms
FROM sensor_readings
WHERE sensor_id IS NOT NULL
