-- Each reading of sensor_1 with every reading of sensor_2 less than three seconds later.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts, seq) AS place
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
)
SELECT a.seq AS first_seq, b.seq AS second_seq, gap_seconds
FROM (SELECT *, unnest(range(3)) AS gap_seconds FROM numbered) AS a
JOIN numbered AS b ON b.ts = a.ts + gap_seconds AND a.place < b.place
WHERE a.sensor_id = 'sensor_1' AND b.sensor_id = 'sensor_2'
