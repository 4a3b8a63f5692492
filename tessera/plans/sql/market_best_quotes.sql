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
  SELECT * FROM t WHERE msgtype = '1017' AND n_fields >= 25
), l AS (
  SELECT trd_date, coalesce(parts[6], '') AS symbol, coalesce(parts[5], '') AS vendortime,
         arg_max_null(parts, (file, line_no)) AS parts
  FROM a GROUP BY 1, 2, 3
)
SELECT trd_date, symbol, vendortime, '1017' AS msgtype, coalesce(parts[2], '') AS timeindex, coalesce(parts[16], '') AS selector, TRY_CAST(NULLIF(CASE WHEN coalesce(parts[16], '') = 'A' THEN coalesce(parts[10], '') WHEN coalesce(parts[16], '') = 'B' THEN CASE WHEN coalesce(parts[26], '') = '' THEN coalesce(parts[10], '') ELSE coalesce(parts[26], '') END WHEN coalesce(parts[16], '') = 'C' THEN CASE WHEN coalesce(parts[25], '') = '' THEN coalesce(parts[10], '') ELSE coalesce(parts[25], '') END END, '') AS DOUBLE) AS bid, TRY_CAST(NULLIF(CASE WHEN coalesce(parts[16], '') = 'A' THEN coalesce(parts[12], '') WHEN coalesce(parts[16], '') = 'B' THEN CASE WHEN coalesce(parts[38], '') = '' THEN coalesce(parts[12], '') ELSE coalesce(parts[38], '') END WHEN coalesce(parts[16], '') = 'C' THEN CASE WHEN coalesce(parts[31], '') = '' THEN coalesce(parts[12], '') ELSE coalesce(parts[31], '') END END, '') AS DOUBLE) AS offer, 'ETL_NBBO' AS created_by FROM l
