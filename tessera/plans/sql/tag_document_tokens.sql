WITH t AS (
  SELECT doc_id, regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+|[^\p{Z}\p{C}]') AS tokens FROM documents
), u AS (
  SELECT doc_id, CAST(i - 1 AS INTEGER) AS position, tokens[i] AS token
  FROM (SELECT doc_id, tokens, unnest(range(1, len(tokens) + 1)) AS i FROM t)
)
SELECT doc_id, position, token, CASE WHEN regexp_full_match(token, '\p{N}+') THEN 'number'
  WHEN regexp_matches(token, '[\p{L}\p{M}]') THEN 'word' ELSE 'symbol' END AS tag FROM u
