-- Five seconds without a fall, taking each sensor's readings by time.
WITH RECURSIVE marked AS (
    SELECT *, row_number() OVER readings AS step, vc < lag(vc, 1, 0) OVER readings AS falls
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
    WINDOW readings AS (PARTITION BY sensor_id ORDER BY ts, seq)
), walk AS (
    -- The deadline after each reading, stepping on from every first reading and every fall.
    SELECT sensor_id, step, CASE WHEN NOT falls THEN {'seq': seq, 'due': ts + 5} END AS deadline
    FROM marked
    WHERE step = 1 OR falls
    UNION ALL
    SELECT marked.sensor_id, marked.step,
           CASE WHEN ts <= deadline.due THEN deadline ELSE {'seq': seq, 'due': ts + 5} END
    FROM walk JOIN marked ON marked.sensor_id = walk.sensor_id AND marked.step = walk.step + 1
    WHERE NOT falls
)
SELECT walk.sensor_id, deadline.seq AS armed_seq, deadline.due AS alert_ts
FROM walk LEFT JOIN marked ON marked.sensor_id = walk.sensor_id AND marked.step = walk.step + 1
WHERE deadline IS NOT NULL AND (marked.ts IS NULL OR marked.ts > deadline.due)
