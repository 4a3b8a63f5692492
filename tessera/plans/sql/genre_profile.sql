SELECT movie_id, CAST(len(string_split(genres, '|')) AS INTEGER) AS n_genres,
       list_contains(string_split(genres, '|'), 'Drama') AS is_drama,
       list_reverse_sort(string_split(genres, '|')) AS genres_desc
FROM movies
