WITH q AS (SELECT "partition", "offset", value FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages) m WHERE topic = 'quotes')
SELECT "partition", "offset", json_extract_string(value, '$.company') AS company,
       CAST(try_strptime(json_extract_string(value, '$.timestamp'), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS quote_time,
       TRY_CAST(json_extract(value, '$.price') AS DOUBLE) AS price, TRY_CAST(json_extract(value, '$.prev_close') AS DOUBLE) AS prev_close,
       TRY_CAST(json_extract(value, '$.price') AS DOUBLE) > TRY_CAST(json_extract(value, '$.prev_close') AS DOUBLE) AS gain
FROM q
