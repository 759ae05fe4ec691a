-- The retraction of a sensor's old count and the addition of its new one, for every reading.
WITH counted AS (
    SELECT seq, sensor_id AS id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS ct
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL
)
SELECT seq, true AS is_add, id, ct FROM counted
UNION ALL
SELECT seq, false, id, ct - 1 FROM counted WHERE ct > 1
