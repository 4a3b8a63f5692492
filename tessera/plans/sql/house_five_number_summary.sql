WITH v AS (
  SELECT 1 AS position, 'price' AS column_name, CAST(price AS DOUBLE) AS v FROM house_sales
  UNION ALL SELECT 2, 'sqft_living', CAST(sqft_living AS DOUBLE) FROM house_sales
  UNION ALL SELECT 3, 'sqft_lot', CAST(sqft_lot AS DOUBLE) FROM house_sales
  UNION ALL SELECT 4, 'bedrooms', CAST(bedrooms AS DOUBLE) FROM house_sales
  UNION ALL SELECT 5, 'bathrooms', CAST(bathrooms AS DOUBLE) FROM house_sales
)
SELECT CAST(position AS INTEGER) AS position, column_name, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM v WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY position, column_name
