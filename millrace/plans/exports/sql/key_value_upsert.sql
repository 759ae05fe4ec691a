-- The last value written to each field.
SELECT pieces[1] AS field, arg_max(pieces[2], seq) AS value, max(seq) AS last_seq
FROM (SELECT seq, string_split(line, ' ') AS pieces FROM kv_lines)
WHERE pieces[1] <> '' AND pieces[2] <> ''
GROUP BY ALL
