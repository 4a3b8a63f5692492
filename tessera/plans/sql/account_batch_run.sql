SELECT 'transactions' AS output, count(*) AS records FROM (
WITH lines AS (
  SELECT file, line_no, line, regexp_replace(line, ',\s*$', '') AS body
  FROM account_txns
  WHERE regexp_matches(line, '^\s*\{.*\}\s*,?\s*$', 's')
), parsed AS (
  SELECT file, line_no,
         json_extract_string(body, '$.ID') AS id_s,
         json_extract_string(body, '$.Account') AS acct_s,
         json_extract_string(body, '$.Account.Number') AS account_number,
         json_extract_string(body, '$.Account.FirstName') AS first_name,
         json_extract_string(body, '$.Account.LastName') AS last_name,
         json_extract_string(body, '$.Date') AS date_s,
         json_extract_string(body, '$.Amount') AS amt_s,
         json_extract_string(body, '$.Description') AS descr
  FROM lines WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
)
SELECT file, line_no, TRY_CAST(id_s AS BIGINT) AS id, account_number, first_name, last_name,
       TRY_CAST(amt_s AS DOUBLE) AS amount,
       CASE WHEN regexp_matches(date_s, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN CAST(try_strptime(date_s, '%m/%d/%Y') AS DATE) END AS date,
       coalesce(descr, 'Unknown') AS description
FROM parsed
WHERE NOT (id_s IS NULL AND acct_s IS NULL AND date_s IS NULL AND amt_s IS NULL AND descr IS NULL)
  AND ((TRY_CAST(amt_s AS DOUBLE) IS NOT NULL AND TRY_CAST(amt_s AS DOUBLE) <> 0)
       OR coalesce(descr, 'Unknown') = 'Unknown')
) UNION ALL
SELECT 'quarantine', count(*) FROM (
SELECT file, line_no, line FROM account_txns
WHERE NOT (regexp_matches(line, '^\s*\{.*\}\s*,?\s*$', 's')
           AND json_valid(regexp_replace(line, ',\s*$', ''))
           AND json_type(CAST(CASE WHEN json_valid(regexp_replace(line, ',\s*$', '')) THEN regexp_replace(line, ',\s*$', '') END AS JSON)) = 'OBJECT')
   OR line IS NULL
) UNION ALL
SELECT 'holders', count(*) FROM (
WITH lines AS (
  SELECT regexp_replace(line, ',\s*$', '') AS body
  FROM account_txns
  WHERE regexp_matches(line, '^\s*\{.*\}\s*,?\s*$', 's')
)
SELECT DISTINCT
       json_extract_string(body, '$.Account.FirstName') || ' ' || json_extract_string(body, '$.Account.LastName') AS full_name,
       json_extract_string(body, '$.Account.Number') AS account_number
FROM lines WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
) UNION ALL
SELECT 'summary', count(*) FROM (
WITH lines AS (
  SELECT file, line_no, line, regexp_replace(line, ',\s*$', '') AS body
  FROM account_txns
  WHERE regexp_matches(line, '^\s*\{.*\}\s*,?\s*$', 's')
), parsed AS (
  SELECT json_extract_string(body, '$.Account.Number') AS account_number,
         TRY_CAST(json_extract_string(body, '$.Amount') AS DOUBLE) AS amount,
         json_extract_string(body, '$.Description') AS description
  FROM lines WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
)
SELECT account_number, avg(amount) AS average_transaction, sum(amount) AS total_transactions,
       count(amount) AS number_of_transactions, max(amount) AS max_transaction, min(amount) AS min_transaction,
       stddev_samp(amount) AS stddev_amount,
       coalesce(list_sort(list_distinct(list(description) FILTER (WHERE description IS NOT NULL))), []::VARCHAR[]) AS descriptions
FROM parsed GROUP BY account_number
)
