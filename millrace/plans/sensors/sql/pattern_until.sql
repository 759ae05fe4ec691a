-- Every run of readings of sensor_1 with no level above 30 between them.
WITH members AS (
    SELECT seq, sum((vc > 30)::INTEGER) OVER so_far AS stops,
           sum((sensor_id = 'sensor_1')::INTEGER) OVER so_far::BIGINT AS place
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
    WINDOW so_far AS (ORDER BY ts, seq)
    QUALIFY sensor_id = 'sensor_1' AND vc <= 30
)
SELECT a.seq AS first_seq, b.seq AS last_seq, b.place - a.place + 1 AS readings
FROM members AS a JOIN members AS b ON a.stops = b.stops AND a.place <= b.place
