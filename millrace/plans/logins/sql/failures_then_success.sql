-- Successes straight after at least three failures within the minute.
WITH runs AS (
    SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'fail') OVER earlier AS run
    FROM login_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW earlier AS (PARTITION BY user_id ORDER BY ts, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT success.seq, user_id, success.ts, success.ip, count(*) AS failures,
       min(failure.ts) AS first_failure_ts
FROM runs AS success JOIN runs AS failure USING (user_id, run)
WHERE success.event_type = 'success' AND failure.event_type = 'fail'
  AND success.ts - failure.ts < 60
GROUP BY ALL
HAVING failures >= 3
