-- Each gauge message once, under the topic of its level.
WITH judged AS (
    SELECT DISTINCT seq, line, string_split(line, ',') AS field,
           try_cast(field[3] AS DOUBLE) AS vc,
           field[1] <> ''
               AND regexp_full_match(field[2], '[+-]?[0-9]+')
               AND try_cast(field[2] AS BIGINT) IS NOT NULL
               AND regexp_full_match(field[3], ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
               AND isfinite(vc) AS valid
    FROM sensor_lines
)
SELECT CASE WHEN valid IS NOT true THEN 'rejected' WHEN vc >= 40 THEN 'alarm'
            WHEN vc >= 30 THEN 'warn' ELSE 'normal' END AS topic,
       line AS value
FROM judged
