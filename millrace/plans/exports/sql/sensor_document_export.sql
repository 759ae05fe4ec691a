-- The text of each reading's document.
WITH spelled AS (
    SELECT *, [printf('%.' || digits || 'E', vc) FOR digits IN range(1, 17)] AS spellings
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(vc)
)
SELECT seq AS doc_id,
       'WaterSensor(' || sensor_id || ',' || ts || ','
           || CASE WHEN vc = 0 OR (abs(vc) >= 0.001 AND abs(vc) < 10000000) THEN vc::VARCHAR
                   ELSE regexp_replace([s FOR s IN spellings IF try_cast(s AS DOUBLE) = vc][1],
                                       'E\+?(-?)0*', 'E\1') END
           || ')' AS data
FROM spelled
