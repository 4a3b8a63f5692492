SELECT zipcode, avg(price) AS mean_price, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q3, quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS iqr
FROM house_sales WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY zipcode
