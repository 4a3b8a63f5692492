WITH t AS (
  SELECT category, strptime(trans_date || ' ' || trans_time, '%Y-%m-%d %H:%M:%S') AS ts FROM card_txns
), b AS (
  SELECT category,
         TIMESTAMP '1970-01-01 00:15:00' + to_seconds(CAST(floor(epoch(ts - TIMESTAMP '1970-01-01 00:15:00') / 2592000) * 2592000 AS BIGINT)) AS bucket_start
  FROM t
)
SELECT bucket_start, bucket_start + INTERVAL 30 DAY AS bucket_end, category, count(*) AS txn_count
FROM b GROUP BY bucket_start, category
