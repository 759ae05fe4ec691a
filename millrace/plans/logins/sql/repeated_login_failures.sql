-- Failures at most two seconds from the user's failure that arrived before.
SELECT seq, user_id, ts, lag(seq) OVER arrivals AS previous_seq,
       abs(ts - lag(ts) OVER arrivals) AS gap_seconds
FROM login_log
WHERE event_type = 'fail' AND user_id IS NOT NULL AND ts IS NOT NULL
WINDOW arrivals AS (PARTITION BY user_id ORDER BY seq)
QUALIFY gap_seconds <= 2
