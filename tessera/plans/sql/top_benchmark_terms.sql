WITH d AS (SELECT DISTINCT lower(list_filter(regexp_split_to_array(text, '\s+'), lambda x: x <> '')[1]) AS term
           FROM benchmark),
t AS (SELECT DISTINCT text FROM documents WHERE text IS NOT NULL),
w AS (SELECT unnest(list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '')) AS term FROM t),
c AS (SELECT term, count(*) AS occurrences FROM w JOIN d USING (term) GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term) AS INTEGER) AS rank, term, occurrences
FROM c ORDER BY occurrences DESC, term LIMIT 20
