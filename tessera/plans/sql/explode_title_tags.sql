WITH i AS (SELECT event_id, CAST(json_extract(new_image, '$.tags.SS') AS VARCHAR[]) AS tags
           FROM (SELECT DISTINCT ON (event_id) * FROM title_changes) d WHERE new_image IS NOT NULL)
SELECT event_id, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS VARCHAR) AS tag FROM i WHERE tags IS NULL OR len(tags) = 0
UNION ALL
SELECT event_id, CAST(u.i - 1 AS INTEGER) AS pos, tags[u.i] AS tag
FROM i, LATERAL (SELECT unnest(range(1, len(tags) + 1)) AS i) u WHERE len(tags) > 0
