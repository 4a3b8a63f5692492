SELECT cc_num, trans_num, unix_time,
       CAST(row_number() OVER (PARTITION BY cc_num ORDER BY unix_time, trans_num) AS INTEGER) AS position
FROM card_txns
