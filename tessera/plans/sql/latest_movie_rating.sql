SELECT user_id, movie_id,
       arg_max_null(rating, (ts, rating IS NOT NULL, coalesce(rating, 0))) AS rating,
       max(ts) AS ts, count(*) AS n_ratings
FROM movie_ratings GROUP BY user_id, movie_id
