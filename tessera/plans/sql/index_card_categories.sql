SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS INTEGER) AS index, count(*) AS rows
FROM card_txns GROUP BY category
