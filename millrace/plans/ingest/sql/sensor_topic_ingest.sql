-- Each gauge message once, with its fields if it is valid.
WITH judged AS (
    SELECT DISTINCT seq, string_split(line, ',') AS field,
           coalesce(field[1] <> ''
               AND regexp_full_match(field[2], '[+-]?[0-9]+')
               AND try_cast(field[2] AS BIGINT) IS NOT NULL
               AND regexp_full_match(field[3], ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
               AND isfinite(try_cast(field[3] AS DOUBLE)), false) AS valid
    FROM sensor_lines
)
SELECT seq, valid, CASE WHEN valid THEN field[1] END AS sensor_id,
       CASE WHEN valid THEN field[2]::BIGINT END AS ts,
       CASE WHEN valid THEN field[3]::DOUBLE END AS vc
FROM judged
