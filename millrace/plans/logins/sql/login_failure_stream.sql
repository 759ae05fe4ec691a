-- Two quick failures in a row, among logins that arrived less than ten seconds late.
WITH accepted AS (
    SELECT *
    FROM login_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY max(ts) OVER (ORDER BY seq) - ts < 10
)
SELECT user_id, seq AS first_seq, lead(seq) OVER attempts AS second_seq,
       lead(ts) OVER attempts AS second_ts
FROM accepted
WINDOW attempts AS (PARTITION BY user_id ORDER BY ts, seq)
QUALIFY event_type = 'fail' AND lead(event_type) OVER attempts = 'fail' AND second_ts - ts < 2
