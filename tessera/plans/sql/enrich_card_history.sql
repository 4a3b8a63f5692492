WITH j AS (
  SELECT t.cc_num, strptime(t.trans_date || ' ' || t.trans_time, '%Y-%m-%d %H:%M:%S') AS trans_time,
         t.trans_num, t.category, t.merchant, t.amt, t.merch_lat, t.merch_long,
         CAST(trunc((DATE '2026-04-01' - CAST(h.dob AS DATE)) / 365) AS INTEGER) AS age,
         h.lat, h.long, t.is_fraud
  FROM card_txns t JOIN card_holders h ON t.cc_num = h.cc_num
), d AS (
  SELECT *, 2 * 6371 * atan2(sqrt(least(greatest(a, 0), 1)), sqrt(1 - least(greatest(a, 0), 1))) AS dist
  FROM (SELECT *, pow(sin((radians(merch_lat) - radians(lat)) / 2), 2)
                 + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2) AS a
        FROM j)
)
SELECT cc_num, trans_time, arg_max_null(trans_num, trans_num) AS trans_num,
       arg_max_null(category, trans_num) AS category, arg_max_null(merchant, trans_num) AS merchant,
       arg_max_null(amt, trans_num) AS amt, arg_max_null(merch_lat, trans_num) AS merch_lat,
       arg_max_null(merch_long, trans_num) AS merch_long, arg_max_null(round(dist, 2), trans_num) AS distance,
       arg_max_null(age, trans_num) AS age, arg_max_null(is_fraud, trans_num) AS is_fraud
FROM d GROUP BY cc_num, trans_time
