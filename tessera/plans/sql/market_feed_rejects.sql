WITH t AS (
  SELECT file, line_no, len(string_split(regexp_replace(line, '\|+$', ''), '|')) AS n_fields,
         CASE WHEN contains(split_part(line, '|', 1), '1013') THEN '1013' WHEN contains(split_part(line, '|', 1), '1041') THEN '1041'
              WHEN contains(split_part(line, '|', 1), '1017') THEN '1017' END AS msgtype
  FROM market_feed
)
SELECT file, line_no, msgtype FROM t
WHERE msgtype IS NOT NULL AND n_fields < CASE WHEN msgtype = '1017' THEN 25 ELSE 6 END
