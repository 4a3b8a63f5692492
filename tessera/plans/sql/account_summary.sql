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
