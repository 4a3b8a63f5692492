WITH s AS (SELECT avg(sqft_living) AS m_sqft_living, stddev_samp(sqft_living) AS s_sqft_living, avg(sqft_lot) AS m_sqft_lot, stddev_samp(sqft_lot) AS s_sqft_lot, avg(bedrooms) AS m_bedrooms, stddev_samp(bedrooms) AS s_bedrooms, avg(bathrooms) AS m_bathrooms, stddev_samp(bathrooms) AS s_bathrooms, avg(grade) AS m_grade, stddev_samp(grade) AS s_grade, avg(yr_built) AS m_yr_built, stddev_samp(yr_built) AS s_yr_built FROM house_sales)
SELECT id, date,
       CASE WHEN sqft_living IS NULL THEN NULL WHEN s_sqft_living = 0 THEN 0.0 ELSE (sqft_living - m_sqft_living) / s_sqft_living END AS z_sqft_living,
       CASE WHEN sqft_lot IS NULL THEN NULL WHEN s_sqft_lot = 0 THEN 0.0 ELSE (sqft_lot - m_sqft_lot) / s_sqft_lot END AS z_sqft_lot,
       CASE WHEN bedrooms IS NULL THEN NULL WHEN s_bedrooms = 0 THEN 0.0 ELSE (bedrooms - m_bedrooms) / s_bedrooms END AS z_bedrooms,
       CASE WHEN bathrooms IS NULL THEN NULL WHEN s_bathrooms = 0 THEN 0.0 ELSE (bathrooms - m_bathrooms) / s_bathrooms END AS z_bathrooms,
       CASE WHEN grade IS NULL THEN NULL WHEN s_grade = 0 THEN 0.0 ELSE (grade - m_grade) / s_grade END AS z_grade,
       CASE WHEN yr_built IS NULL THEN NULL WHEN s_yr_built = 0 THEN 0.0 ELSE (yr_built - m_yr_built) / s_yr_built END AS z_yr_built
FROM house_sales, s
