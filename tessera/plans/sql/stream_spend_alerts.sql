WITH s AS (WITH v AS (
SELECT * FROM (WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", value
  FROM messages WHERE topic = 'account_tx'
), f AS (
  SELECT "partition", "offset", "timestamp", value, string_split(value, ',') AS parts FROM recs
), t AS (
  SELECT "partition", "offset", "timestamp", value, parts,
         CASE WHEN regexp_matches(parts[1], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(parts[1]) AS BIGINT) END AS id,
         CASE WHEN regexp_matches(parts[2], '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(parts[2], '%m/%d/%Y') AS DATE) END AS d,
         CASE WHEN regexp_matches(parts[4], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
              THEN TRY_CAST(trim(parts[4]) AS DOUBLE) END AS amt
  FROM f
), r AS (
  SELECT *, CASE WHEN trim(value) = 'id,date,account,amount,description' THEN 'header'
                 WHEN len(parts) <> 5 THEN 'field_count'
                 WHEN id IS NULL THEN 'bad_id'
                 WHEN d IS NULL THEN 'bad_date'
                 WHEN amt IS NULL THEN 'bad_amount' END AS reason
  FROM t
)
SELECT "partition", "offset", "timestamp", value AS line, reason, id,
       CASE WHEN reason IS NULL THEN d END AS txn_date,
       CASE WHEN reason IS NULL THEN parts[3] END AS account,
       CASE WHEN reason IS NULL THEN amt END AS amount,
       CASE WHEN reason IS NULL THEN parts[5] END AS description
FROM r
) x WHERE reason IS NULL
), w AS (SELECT account, amount, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS ws FROM v),
a AS (SELECT account, sum(amount) AS total_amount, count(*) AS tx_count, max(ws) AS window_start,
             count(*) FILTER (WHERE amount > 4000) AS over_limit_count FROM w GROUP BY account)
SELECT a.account, a.total_amount, a.tx_count, a.window_start,
       (SELECT avg(amount) FROM w WHERE w.account = a.account AND w.ws = a.window_start) AS window_mean,
       a.over_limit_count
FROM a
), h AS (WITH lines AS (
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
SELECT s.account, s.total_amount / s.tx_count AS lifetime_mean, s.window_mean, h.average_transaction AS historic_mean
FROM s JOIN h ON s.account = h.account_number
WHERE h.average_transaction IS NOT NULL
  AND (s.total_amount / s.tx_count - h.average_transaction > 2000 OR s.window_mean - h.average_transaction > 2000)
