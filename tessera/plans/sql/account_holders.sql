WITH lines AS (
  SELECT regexp_replace(line, ',\s*$', '') AS body
  FROM account_txns
  WHERE regexp_matches(line, '^\s*\{.*\}\s*,?\s*$', 's')
)
SELECT DISTINCT
       json_extract_string(body, '$.Account.FirstName') || ' ' || json_extract_string(body, '$.Account.LastName') AS full_name,
       json_extract_string(body, '$.Account.Number') AS account_number
FROM lines WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
