WITH o AS (SELECT "partition", "offset", value FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages) m WHERE topic = 'card_tx'
           AND regexp_matches(value, '^\s*\{.*\}\s*,?\s*$', 's') AND json_valid(value) AND json_type(value::JSON) = 'OBJECT')
SELECT o."partition", o."offset", h.cc_num, json_extract_string(o.value, '$.trans_num') AS trans_num,
       TRY_CAST(json_extract_string(o.value, '$.amt') AS DOUBLE) AS amt, h.first, h.last, h.gender, h.city, h.state
FROM o JOIN card_holders h ON json_extract_string(o.value, '$.cc_num') = h.cc_num
