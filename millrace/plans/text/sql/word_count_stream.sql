-- How often each space-separated word occurs.
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
