WITH p AS (SELECT amt FROM card_txns WHERE is_fraud = 1),
n AS (SELECT amt FROM card_txns WHERE NOT is_fraud = 1),
u AS (SELECT sum(CASE WHEN p.amt > n.amt THEN 1.0 WHEN p.amt = n.amt THEN 0.5 ELSE 0 END) AS u FROM p, n)
SELECT u / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) AS auc_roc,
       (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives
FROM u
