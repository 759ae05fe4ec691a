-- The payload of every published message.
SELECT line AS value FROM text_lines WHERE line IS NOT NULL
