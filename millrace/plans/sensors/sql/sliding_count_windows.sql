-- A sensor's last three readings, after every second one.
SELECT sensor_id, min(seq) OVER recent AS first_seq, seq AS last_seq,
       count(*) OVER recent AS readings, sum(vc) OVER recent AS total_vc
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
WINDOW recent AS (PARTITION BY sensor_id ORDER BY seq ROWS 2 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY seq) % 2 = 0
