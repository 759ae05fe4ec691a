-- Readings after which nothing arrives from their sensor for more than an hour.
SELECT sensor_id, arrival_ms AS last_ms, arrival_ms + 3600000 AS alert_ms,
       lead(arrival_ms) OVER (PARTITION BY sensor_id ORDER BY arrival_ms) AS resumed_ms
FROM sensor_readings
WHERE sensor_id IS NOT NULL
QUALIFY coalesce(resumed_ms, max(arrival_ms) OVER ()) > alert_ms
