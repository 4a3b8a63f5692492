WITH c AS (
  SELECT count(*) FILTER (WHERE amt > 250 AND is_fraud = 1) AS tp,
         count(*) FILTER (WHERE NOT amt > 250 AND NOT is_fraud = 1) AS tn,
         count(*) FILTER (WHERE amt > 250 AND NOT is_fraud = 1) AS fp,
         count(*) FILTER (WHERE NOT amt > 250 AND is_fraud = 1) AS fn
  FROM card_txns
), d AS (SELECT tp, tn, fp, fn, tp::DOUBLE AS p, tn::DOUBLE AS n, fp::DOUBLE AS f, fn::DOUBLE AS m FROM c)
SELECT tp, tn, fp, fn,
       CASE WHEN p + m <> 0 THEN p / (p + m) END AS recall,
       CASE WHEN n + f <> 0 THEN n / (n + f) END AS specificity,
       CASE WHEN p + f <> 0 THEN p / (p + f) END AS precision,
       CASE WHEN n + m <> 0 THEN n / (n + m) END AS npv,
       CASE WHEN f + n <> 0 THEN f / (f + n) END AS fpr,
       CASE WHEN m + p <> 0 THEN m / (m + p) END AS fnr,
       CASE WHEN f + p <> 0 THEN f / (f + p) END AS fdr,
       CASE WHEN p + n + f + m <> 0 THEN (p + n) / (p + n + f + m) END AS accuracy,
       CASE WHEN 2 * p + f + m <> 0 THEN 2 * p / (2 * p + f + m) END AS f1,
       CASE WHEN (p + f) * (p + m) * (n + f) * (n + m) <> 0
            THEN (p * n - f * m) / sqrt((p + f) * (p + m) * (n + f) * (n + m)) END AS mcc
FROM d
