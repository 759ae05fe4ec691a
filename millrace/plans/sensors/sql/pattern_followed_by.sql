-- Each reading of sensor_1 with the first later reading of sensor_2.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts, seq) AS place
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
)
SELECT a.seq AS first_seq, b.seq AS second_seq, b.ts - a.ts AS gap_seconds
FROM (SELECT * FROM numbered WHERE sensor_id = 'sensor_1') AS a
ASOF JOIN (SELECT * FROM numbered WHERE sensor_id = 'sensor_2') AS b ON a.place < b.place
