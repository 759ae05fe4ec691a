-- A firing per window for its readings on time, and one for each that is up to two seconds late.
WITH met AS (
    SELECT *, floor(ts / 5)::BIGINT * 5 AS window_start, max(ts) OVER earlier - 3 AS watermark
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), firings AS (
    SELECT sensor_id, window_start,
           CASE WHEN watermark >= window_start + 5 THEN seq END AS trigger_seq, count(*) AS added
    FROM met
    WHERE watermark IS NULL OR watermark < window_start + 7
    GROUP BY ALL
)
SELECT sensor_id, window_start, row_number() OVER so_far AS firing_no, trigger_seq,
       (sum(added) OVER so_far)::BIGINT AS readings
FROM firings
WINDOW so_far AS (PARTITION BY sensor_id, window_start ORDER BY trigger_seq NULLS FIRST)
