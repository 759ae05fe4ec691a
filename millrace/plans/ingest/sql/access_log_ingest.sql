-- The status and the typed fields of every line of the web log.
WITH split AS (
    SELECT seq, string_split(line, ' ') AS pieces,
           try_strptime(pieces[4], '%d/%m/%Y:%H:%M:%S') AS moment
    FROM access_log
), judged AS (
    SELECT *,
           CASE WHEN coalesce(pieces[7], '') = '' THEN 'too_few_fields'
                WHEN strftime(moment, '%d/%m/%Y:%H:%M:%S') = pieces[4] THEN 'ok'
                ELSE 'bad_time' END AS status,
           CASE WHEN status = 'ok' THEN pieces END AS field
    FROM split
)
SELECT seq, status, field[1] AS ip, field[2] AS user_id,
       CASE WHEN status = 'ok' THEN epoch_ms(moment) END AS ts_ms,
       field[6] AS method, field[7] AS url
FROM judged
