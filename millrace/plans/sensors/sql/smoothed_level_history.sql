-- Each sensor's moving average, and an alarm that starts at 40 and stops below 30.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT seq, sensor_id, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
), steps AS (
    SELECT seq, sensor_id, n, vc AS smoothed_vc FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.seq, r.sensor_id, r.n, smoothed_vc / 2 + vc / 2
    FROM steps s JOIN numbered r ON r.sensor_id = s.sensor_id AND r.n = s.n + 1
)
SELECT seq, sensor_id, smoothed_vc,
       last_value(CASE WHEN smoothed_vc >= 40 THEN true WHEN smoothed_vc < 30 THEN false END
                  IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY seq) IS true AS alarm
FROM steps
