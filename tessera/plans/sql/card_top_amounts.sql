SELECT CAST(row_number() OVER (ORDER BY amt DESC, trans_num ASC) AS INTEGER) AS rank, trans_num, cc_num, amt
FROM card_txns ORDER BY amt DESC, trans_num ASC LIMIT 10
