SELECT count(DISTINCT merchant) + max(CASE WHEN merchant IS NULL THEN 1 ELSE 0 END) AS distinct_merchants
FROM card_txns
