WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", value
  FROM messages WHERE topic = 'account_tx'
), f AS (
  SELECT "partition", "offset", value, string_split(value, ',') AS parts FROM recs
), t AS (
  SELECT "partition", "offset", value, parts,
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
SELECT "partition", "offset", value AS line, reason, id,
       CASE WHEN reason IS NULL THEN d END AS txn_date,
       CASE WHEN reason IS NULL THEN parts[3] END AS account,
       CASE WHEN reason IS NULL THEN amt END AS amount,
       CASE WHEN reason IS NULL THEN parts[5] END AS description
FROM r
