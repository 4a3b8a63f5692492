SELECT file, line_no, line FROM account_txns
WHERE NOT (regexp_matches(line, '^\s*\{.*\}\s*,?\s*$', 's')
           AND json_valid(regexp_replace(line, ',\s*$', ''))
           AND json_type(CAST(CASE WHEN json_valid(regexp_replace(line, ',\s*$', '')) THEN regexp_replace(line, ',\s*$', '') END AS JSON)) = 'OBJECT')
   OR line IS NULL
