WITH p AS (
  SELECT price, 50000 + 250 * sqft_living + 120000 * (grade - 7) + 500000 * waterfront + 40000 * view AS prediction
  FROM house_sales
)
SELECT avg((price - prediction) ^ 2) AS mse, sqrt(avg((price - prediction) ^ 2)) AS rmse,
       avg(abs(price - prediction)) AS mae,
       1 - sum((price - prediction) ^ 2) / (var_pop(price) * count(*)) AS r2,
       var_pop(prediction) AS explained_variance, max(abs(price - prediction)) AS max_error, count(*) AS n
FROM p
