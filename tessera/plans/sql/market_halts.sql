WITH p AS (
  SELECT file, line_no, line, string_split(line, '|') AS parts,
         len(string_split(regexp_replace(line, '\|+$', ''), '|')) AS n_fields,
         CAST(regexp_extract(file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS trd_date
  FROM market_feed
), t AS (
  SELECT *, CASE WHEN contains(parts[1], '1013') THEN '1013' WHEN contains(parts[1], '1041') THEN '1041'
                 WHEN contains(parts[1], '1017') THEN '1017' END AS msgtype
  FROM p
), a AS (
  SELECT * FROM t WHERE msgtype = '1013' AND n_fields >= 6
), l AS (
  SELECT trd_date, coalesce(parts[6], '') AS symbol, coalesce(parts[5], '') AS vendortime,
         arg_max_null(parts, (file, line_no)) AS parts
  FROM a GROUP BY 1, 2, 3
)
SELECT trd_date, symbol, vendortime, '1013' AS msgtype, coalesce(parts[7], '') AS reasoncode, coalesce(parts[8], '') AS statuscode, coalesce(parts[9], '') AS updatetime, coalesce(parts[10], '') AS message, 'ETL_HALTS' AS created_by FROM l
