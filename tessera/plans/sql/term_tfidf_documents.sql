WITH n AS (SELECT count(*) AS n FROM documents),
w AS (SELECT doc_id, unnest(list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '')) AS term
      FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM w GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT doc_id, term, tf, df, tf * ln(n.n / (1 + df)) AS tfidf FROM tf JOIN df USING (term), n
