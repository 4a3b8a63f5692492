SELECT cc_num, trans_num, unix_time, amt,
       avg(amt) OVER (PARTITION BY cc_num ORDER BY unix_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_avg
FROM card_txns
