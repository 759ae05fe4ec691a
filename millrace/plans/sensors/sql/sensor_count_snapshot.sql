-- Readings per sensor.
SELECT sensor_id AS id, count(*) AS ct FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY id
