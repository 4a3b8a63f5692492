SELECT CASE WHEN amt < 0 THEN 'refund' WHEN amt < 20 THEN 'small' WHEN amt < 200 THEN 'medium'
            WHEN amt < 1000 THEN 'large' ELSE 'very_large' END AS band,
       count(*) AS txn_count
FROM card_txns GROUP BY 1
