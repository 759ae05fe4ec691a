-- Every two and every three successive readings of sensor_1.
WITH ahead AS (
    SELECT seq, list(seq) OVER three AS seqs, list(vc) OVER three AS all_levels
    FROM sensor_readings
    WHERE sensor_id = 'sensor_1' AND ts IS NOT NULL AND isfinite(vc)
    WINDOW three AS (ORDER BY ts, seq ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
)
SELECT seq AS first_seq, readings, seqs[readings] AS last_seq, all_levels[:readings] AS levels
FROM (SELECT *, unnest([2, 3]) AS readings FROM ahead)
WHERE readings <= len(seqs)
