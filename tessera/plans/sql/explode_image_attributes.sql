WITH i AS (SELECT event_id, new_image FROM (SELECT DISTINCT ON (event_id) * FROM title_changes) d WHERE new_image IS NOT NULL),
a AS (SELECT event_id, unnest(json_keys(new_image)) AS attribute, new_image FROM i),
b AS (SELECT event_id, attribute, json_extract(new_image, '$."' || attribute || '"') AS obj FROM a),
c AS (SELECT event_id, attribute, obj, unnest(json_keys(obj)) AS type_tag FROM b)
SELECT event_id, attribute, type_tag,
       CASE WHEN type_tag = 'SS' THEN array_to_string(CAST(json_extract(obj, '$.SS') AS VARCHAR[]), ',')
            ELSE json_extract_string(obj, '$."' || type_tag || '"') END AS value
FROM c
