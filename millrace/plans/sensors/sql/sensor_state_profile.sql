-- Each sensor's latest levels and its readings per band.
SELECT sensor_id, max(seq) AS last_seq, arg_max(vc, seq) AS last_vc,
       list_reverse(list(vc ORDER BY seq DESC)[:5]) AS recent_vc,
       count(*) FILTER (vc >= 40) AS alarm_count,
       count(*) FILTER (vc >= 30 AND vc < 40) AS warn_count,
       count(*) FILTER (vc < 30) AS normal_count
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
GROUP BY sensor_id
