SELECT lower(trim(merchant)) AS merchant_key,
       arg_min_null(trans_num, (unix_time, trans_num)) AS first_trans_num,
       arg_min_null(amt, (unix_time, trans_num)) AS first_amt
FROM card_txns WHERE merchant IS NOT NULL GROUP BY 1
