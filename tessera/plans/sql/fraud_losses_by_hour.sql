SELECT category, hour, count(*) AS transactions, count(loss) AS fraud_transactions, coalesce(sum(loss), 0) AS fraud_amount,
       max(loss) AS largest_fraud, min(loss) AS smallest_fraud, avg(loss) AS mean_fraud, count(loss) / count(*) AS fraud_share
FROM (SELECT DISTINCT ON (trans_num) category, CASE WHEN is_fraud = 1 THEN amt END AS loss,
             CASE WHEN regexp_full_match(trans_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(trans_time[1:2] AS INT) END AS hour
      FROM card_txns)
GROUP BY category, hour
