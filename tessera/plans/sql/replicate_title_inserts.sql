SELECT event_id, TRY_CAST(json_extract_string(new_image, '$.year.N') AS INTEGER) AS year,
       json_extract_string(new_image, '$.title.S') AS title,
       TRY_CAST(json_extract_string(new_image, '$.rating.N') AS DOUBLE) AS rating,
       TRY_CAST(json_extract_string(new_image, '$.running_time.N') AS INTEGER) AS running_time,
       json_extract_string(new_image, '$.actor.S') AS actor,
       CAST(TRY_CAST(json_extract_string(new_image, '$.uploaded.S') AS TIMESTAMPTZ) AS TIMESTAMPTZ) AS uploaded
FROM (SELECT DISTINCT ON (event_id) * FROM title_changes) c WHERE event_name = 'INSERT'
