WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", key, value
           FROM messages WHERE topic = 'card_tx'),
f AS (SELECT "partition", min("offset") AS first FROM r GROUP BY 1)
SELECT r."partition", r."offset", r."timestamp", r.key, r.value
FROM r JOIN f USING ("partition")
WHERE r."offset" >= f.first + 100 AND r."offset" < f.first + 600
