WITH p AS (
  SELECT file, line_no, string_split(line, '|') AS parts,
         len(string_split(regexp_replace(line, '\|+$', ''), '|')) AS n_fields,
         CAST(regexp_extract(file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS trd_date
  FROM market_feed
), t AS (
  SELECT *, coalesce(parts[6], '') AS symbol, coalesce(parts[5], '') AS vendortime,
         CASE WHEN contains(parts[1], '1013') THEN '1013' WHEN contains(parts[1], '1041') THEN '1041'
              WHEN contains(parts[1], '1017') THEN '1017' END AS msgtype
  FROM p
), a AS (
  SELECT *, n_fields >= CASE WHEN msgtype = '1017' THEN 25 ELSE 6 END AS accepted FROM t WHERE msgtype IS NOT NULL
), l AS (
  SELECT trd_date, symbol, vendortime, msgtype, arg_max(parts, (file, line_no)) AS parts
  FROM a WHERE accepted GROUP BY ALL
), b AS (
  SELECT trd_date, symbol, vendortime, parts[10] AS effectivetime, CAST(parts[7] AS DOUBLE) AS limit_down,
         CAST(parts[8] AS DOUBLE) AS limit_up
  FROM l WHERE msgtype = '1041' AND regexp_full_match(parts[10], '[0-9]{9}')
    AND regexp_full_match(parts[7], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
    AND regexp_full_match(parts[8], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
), q AS (
  SELECT trd_date, symbol, vendortime,
         CASE WHEN regexp_full_match(parts[10], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(parts[10] AS DOUBLE) END AS bid,
         CASE WHEN regexp_full_match(parts[12], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(parts[12] AS DOUBLE) END AS offer
  FROM l WHERE msgtype = '1017'
), f AS (
  SELECT q.trd_date, q.symbol, q.vendortime,
         arg_max(struct_pack(d := b.limit_down, u := b.limit_up), (b.effectivetime, b.vendortime)) AS band
  FROM q JOIN b ON b.trd_date = q.trd_date AND b.symbol = q.symbol AND b.effectivetime <= q.vendortime
  GROUP BY ALL
)
SELECT q.*, band.d AS limit_down, band.u AS limit_up,
       CASE WHEN band IS NOT NULL THEN coalesce(bid < band.d, false) OR coalesce(offer > band.u, false) END AS outside
FROM q LEFT JOIN f USING (trd_date, symbol, vendortime)
