SELECT topic, "partition", max("offset") AS max_offset, max("offset") + 1 AS next_offset, count(*) AS records
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages) m GROUP BY topic, "partition"
