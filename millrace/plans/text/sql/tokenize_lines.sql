-- The words of each line, numbered from 1.
SELECT seq, generate_subscripts(words, 1)::INTEGER AS word_no, unnest(words) AS word
FROM (SELECT seq, [w FOR w IN string_split(line, ' ') IF w <> ''] AS words FROM text_lines)
