-- Count, sum and maximum per sensor and five seconds of arrival time, every two seconds.
SELECT sensor_id, (floor(arrival_ms / 2000)::BIGINT - back) * 2000 + 5000 AS window_end_ms,
       count(*) AS readings, sum(vc) AS total_vc, max(vc) AS max_vc
FROM (SELECT *, unnest(range(3)) AS back FROM sensor_readings)
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc) AND arrival_ms < window_end_ms
GROUP BY ALL
