-- Each sensor's readings in full groups of five.
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) + 4) // 5 AS window_no
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
)
SELECT sensor_id, window_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(vc) AS total_vc
FROM numbered
GROUP BY ALL
HAVING count(*) = 5
