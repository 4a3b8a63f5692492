WITH p AS (
  SELECT file, line_no, line, string_split(line, '|') AS parts,
         len(string_split(regexp_replace(line, '\|+$', ''), '|')) AS n_fields,
         CAST(regexp_extract(file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS trd_date
  FROM market_feed
), t AS (
  SELECT *, CASE WHEN contains(parts[1], '1013') THEN '1013' WHEN contains(parts[1], '1041') THEN '1041'
                 WHEN contains(parts[1], '1017') THEN '1017' END AS msgtype
  FROM p
)
SELECT msgtype, count(*) FILTER (WHERE n_fields >= CASE WHEN msgtype = '1017' THEN 25 ELSE 6 END) AS accepted,
       count(*) FILTER (WHERE n_fields < CASE WHEN msgtype = '1017' THEN 25 ELSE 6 END) AS rejected
FROM t WHERE msgtype IS NOT NULL GROUP BY msgtype
