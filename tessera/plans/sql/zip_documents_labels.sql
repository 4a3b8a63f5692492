WITH d AS (SELECT doc_id, row_number() OVER (ORDER BY doc_id) AS position FROM documents),
l AS (SELECT doc_id AS label_doc_id, quality, toxic,
             row_number() OVER (ORDER BY doc_id, quality, toxic) AS position FROM labels)
SELECT CAST(d.position AS BIGINT) AS position, d.doc_id, l.label_doc_id, l.quality, l.toxic
FROM d JOIN l USING (position)
