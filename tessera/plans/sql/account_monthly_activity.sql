SELECT account_number, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(max(date) - min(date) AS INTEGER) AS active_span_days, sum(amount) AS total_amount, count(*) AS txn_count
FROM (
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
) AS c
WHERE date IS NOT NULL
GROUP BY 1, 2
