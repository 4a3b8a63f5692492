WITH c AS (
  SELECT TRY_CAST(json_extract_string(keys, '$.year.N') AS INTEGER) AS year,
         json_extract_string(keys, '$.title.S') AS title, seq, event_name, new_image
  FROM (SELECT DISTINCT ON (event_id) * FROM title_changes) d
), l AS (
  SELECT year, title, arg_max_null(seq, seq) AS seq, arg_max_null(event_name, seq) AS event_name,
         arg_max_null(new_image, seq) AS new_image
  FROM c GROUP BY year, title
)
SELECT year, title, TRY_CAST(json_extract_string(new_image, '$.rating.N') AS DOUBLE) AS rating,
       TRY_CAST(json_extract_string(new_image, '$.running_time.N') AS INTEGER) AS running_time,
       json_extract_string(new_image, '$.actor.S') AS actor,
       CAST(TRY_CAST(json_extract_string(new_image, '$.uploaded.S') AS TIMESTAMPTZ) AS TIMESTAMPTZ) AS uploaded, seq AS last_seq
FROM l WHERE event_name <> 'REMOVE'
