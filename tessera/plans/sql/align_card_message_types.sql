WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
           FROM messages WHERE topic = 'card_tx'),
o AS (SELECT * FROM r WHERE regexp_matches(value, '^\s*\{.*\}\s*,?\s*$', 's') AND json_valid(value)
                        AND json_type(value::JSON) = 'OBJECT')
SELECT "partition", "offset",
       json_extract_string(value, '$.cc_num') AS cc_num, json_extract_string(value, '$.first') AS first,
       json_extract_string(value, '$.last') AS last, json_extract_string(value, '$.trans_num') AS trans_num,
       try_strptime(json_extract_string(value, '$.trans_time'), '%Y-%m-%d %H:%M:%S') AS trans_time,
       json_extract_string(value, '$.category') AS category, json_extract_string(value, '$.merchant') AS merchant,
       TRY_CAST(json_extract_string(value, '$.amt') AS DOUBLE) AS amt,
       TRY_CAST(json_extract_string(value, '$.merch_lat') AS DOUBLE) AS merch_lat,
       TRY_CAST(json_extract_string(value, '$.merch_long') AS DOUBLE) AS merch_long
FROM o
