WITH t AS (SELECT DISTINCT text FROM documents WHERE text IS NOT NULL AND text <> ''),
w AS (SELECT unnest(string_split(text, ' ')) AS word FROM t)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
