-- Needs the views fix_orders and halts: the results of ingest_fix_orders.sql and market_halts.sql.
WITH o AS (
  SELECT *, epoch_ms(transacttime) AS at FROM fix_orders WHERE msgtype = 'D'
), h AS (
  SELECT *, trd_date + INTERVAL (CAST(substr(vendortime, 1, 2) AS INT)) HOUR + INTERVAL (CAST(substr(vendortime, 3, 2) AS INT)) MINUTE
         + INTERVAL (CAST(substr(vendortime, 5, 5) AS INT)) MILLISECOND AS at
  FROM halts WHERE regexp_full_match(vendortime, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9][0-9]{3}')
)
SELECT clordid, stocksymbol AS symbol, transacttime, orderqty, h.vendortime AS halt_time, reasoncode, statuscode,
       statuscode <> 'T' AS halted
FROM o ASOF LEFT JOIN h ON h.symbol = o.stocksymbol AND h.trd_date = CAST(o.at AS DATE) AND h.at <= o.at
