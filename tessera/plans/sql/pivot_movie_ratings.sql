WITH f AS (
  SELECT user_id, movie_id, arg_min_null(rating, (ts, rating)) AS r
  FROM movie_ratings WHERE rating IS NOT NULL AND movie_id IN (1, 2, 3, 4, 5) GROUP BY user_id, movie_id
), u AS (SELECT DISTINCT user_id FROM movie_ratings)
SELECT u.user_id,
       CAST(coalesce(max(r) FILTER (WHERE movie_id = 1), 3) AS FLOAT) AS movie_1,
       CAST(coalesce(max(r) FILTER (WHERE movie_id = 2), 3) AS FLOAT) AS movie_2,
       CAST(coalesce(max(r) FILTER (WHERE movie_id = 3), 3) AS FLOAT) AS movie_3,
       CAST(coalesce(max(r) FILTER (WHERE movie_id = 4), 3) AS FLOAT) AS movie_4,
       CAST(coalesce(max(r) FILTER (WHERE movie_id = 5), 3) AS FLOAT) AS movie_5
FROM u LEFT JOIN f USING (user_id) GROUP BY u.user_id
