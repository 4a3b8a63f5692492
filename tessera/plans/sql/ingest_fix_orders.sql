WITH r AS (
  SELECT "partition", "offset", value,
         list_transform(list_filter(string_split(value, chr(1)), lambda p: p <> ''),
                        lambda p: {'tag': split_part(p, '=', 1), 'val': CASE WHEN strpos(p, '=') > 0 THEN substr(p, strpos(p, '=') + 1) ELSE p END}) AS tags
  FROM messages WHERE topic = 'fix'
), v AS (
  SELECT *,
    list_filter(tags, lambda t: t.tag = '55')[-1].val AS t55, list_filter(tags, lambda t: t.tag = '60')[-1].val AS t60,
    list_filter(tags, lambda t: t.tag = '11')[-1].val AS t11, list_filter(tags, lambda t: t.tag = '35')[-1].val AS t35,
    list_filter(tags, lambda t: t.tag = '38')[-1].val AS t38, list_filter(tags, lambda t: t.tag = '151')[-1].val AS t151,
    list_filter(tags, lambda t: t.tag = '14')[-1].val AS t14, list_filter(tags, lambda t: t.tag = '6')[-1].val AS t6
  FROM r
), ok AS (
  SELECT * FROM v
  WHERE t55 IS NOT NULL AND regexp_matches(t60, '^[+-]?[0-9]+$') AND t11 IS NOT NULL AND t35 IS NOT NULL
    AND (t35 <> 'D' OR (regexp_matches(t38, '^[+-]?[0-9]+$') AND TRY_CAST(t38 AS INTEGER) IS NOT NULL))
)
SELECT DISTINCT t55 AS stocksymbol, CAST(t60 AS BIGINT) AS transacttime, t11 AS clordid, t35 AS msgtype,
       CASE WHEN t35 = 'D' THEN TRY_CAST(t38 AS INTEGER) END AS orderqty,
       CASE WHEN regexp_matches(t151, '^[+-]?[0-9]+$') THEN TRY_CAST(t151 AS INTEGER) END AS leavesqty,
       CASE WHEN regexp_matches(t14, '^[+-]?[0-9]+$') THEN TRY_CAST(t14 AS INTEGER) END AS cumqty,
       CASE WHEN regexp_matches(t6, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(t6 AS DOUBLE) END AS avgpx
FROM ok
