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
)
SELECT trd_date, msgtype, count(*) FILTER (accepted) AS accepted, count(*) FILTER (NOT accepted) AS rejected,
       count(*) FILTER (accepted) - count(DISTINCT (symbol, vendortime)) FILTER (accepted) AS superseded,
       count(DISTINCT (symbol, vendortime)) FILTER (accepted) AS exported
FROM a GROUP BY trd_date, msgtype
