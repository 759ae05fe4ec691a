-- Two failures of a user in a row, less than two seconds apart.
SELECT user_id, seq AS first_seq, lead(seq) OVER attempts AS second_seq,
       ts AS first_ts, lead(ts) OVER attempts AS second_ts
FROM login_log
WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW attempts AS (PARTITION BY user_id ORDER BY ts, seq)
QUALIFY event_type = 'fail' AND lead(event_type) OVER attempts = 'fail' AND second_ts - ts < 2
