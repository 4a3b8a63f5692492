SELECT 'price' AS column_name, count(price) AS n, avg(price) AS mean, stddev_samp(price) AS stddev, var_samp(price) AS variance, CAST(min(price) AS DOUBLE) AS min, CAST(max(price) AS DOUBLE) AS max FROM house_sales
UNION ALL
SELECT 'sqft_living' AS column_name, count(sqft_living) AS n, avg(sqft_living) AS mean, stddev_samp(sqft_living) AS stddev, var_samp(sqft_living) AS variance, CAST(min(sqft_living) AS DOUBLE) AS min, CAST(max(sqft_living) AS DOUBLE) AS max FROM house_sales
UNION ALL
SELECT 'grade' AS column_name, count(grade) AS n, avg(grade) AS mean, stddev_samp(grade) AS stddev, var_samp(grade) AS variance, CAST(min(grade) AS DOUBLE) AS min, CAST(max(grade) AS DOUBLE) AS max FROM house_sales
UNION ALL
SELECT 'bathrooms' AS column_name, count(bathrooms) AS n, avg(bathrooms) AS mean, stddev_samp(bathrooms) AS stddev, var_samp(bathrooms) AS variance, CAST(min(bathrooms) AS DOUBLE) AS min, CAST(max(bathrooms) AS DOUBLE) AS max FROM house_sales
