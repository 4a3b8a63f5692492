WITH f AS (
  SELECT 'category' AS feature, category AS value, is_fraud AS y FROM card_txns
  UNION ALL SELECT 'hour', CAST(CAST(substr(trans_time, 1, 2) AS INTEGER) AS VARCHAR), is_fraud FROM card_txns
  UNION ALL SELECT 'weekday', CAST(dayofweek(CAST(trans_date AS DATE)) AS VARCHAR), is_fraud FROM card_txns
  UNION ALL SELECT 'merchant', merchant, is_fraud FROM card_txns
), o AS (SELECT feature, value, y, count(*) AS o FROM f GROUP BY ALL),
r AS (SELECT feature, value, sum(o) AS r FROM o GROUP BY ALL),
c AS (SELECT feature, y, sum(o) AS c FROM o GROUP BY ALL),
n AS (SELECT feature, sum(o) AS n, count(DISTINCT y) AS labels,
             count(DISTINCT coalesce(value, chr(0))) AS vals FROM o GROUP BY ALL),
s AS (
  SELECT o.feature, sum(o.o * o.o / (r.r * c.c)) AS s
  FROM o JOIN r ON o.feature = r.feature AND o.value IS NOT DISTINCT FROM r.value
         JOIN c ON o.feature = c.feature AND o.y = c.y
  GROUP BY o.feature
), st AS (
  SELECT s.feature, n.n * s.s - n.n AS statistic, CAST((n.vals - 1) * (n.labels - 1) AS INTEGER) AS dof
  FROM s JOIN n USING (feature)
)
SELECT feature, statistic, dof, row_number() OVER (ORDER BY statistic DESC, feature) <= 2 AS selected FROM st
