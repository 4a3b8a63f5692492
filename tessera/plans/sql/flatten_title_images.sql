WITH i AS (SELECT event_id, seq, new_image AS j,
                  CAST(json_extract(new_image, '$.tags.SS') AS VARCHAR[]) AS tags
           FROM (SELECT DISTINCT ON (event_id) * FROM title_changes) d WHERE new_image IS NOT NULL),
t AS (
  SELECT *, NULL AS tag FROM i WHERE tags IS NULL OR len(tags) = 0
  UNION ALL SELECT i.*, unnest(tags) AS tag FROM i WHERE len(tags) > 0
)
SELECT event_id, seq, json_extract_string(j, '$.actor.S') AS actor_S, json_extract_string(j, '$.rating.N') AS rating_N,
       json_extract_string(j, '$.running_time.N') AS running_time_N, CAST(tag AS VARCHAR) AS tags_SS,
       json_extract_string(j, '$.title.S') AS title_S, json_extract_string(j, '$.uploaded.S') AS uploaded_S,
       json_extract_string(j, '$.year.N') AS year_N
FROM t
