WITH t AS (SELECT CAST(range * 50 AS DOUBLE) AS threshold FROM range(0, 31)),
tot AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS pos FROM card_txns),
m AS (
  SELECT t.threshold,
         (SELECT count(*) FROM card_txns c WHERE c.amt >= t.threshold) AS flagged,
         (SELECT count(*) FROM card_txns c WHERE c.amt >= t.threshold AND c.is_fraud = 1) AS tp
  FROM t
), pr AS (
  SELECT threshold, CASE WHEN flagged > 0 THEN tp / flagged END AS precision,
         CASE WHEN pos > 0 THEN tp / pos END AS recall
  FROM m, tot
)
SELECT threshold, precision, recall,
       CASE WHEN 0.25 * precision + recall > 0 THEN 1.25 * precision * recall / (0.25 * precision + recall) END AS f_beta
FROM pr
