SELECT file, line_no, CAST(u.i - 1 AS INTEGER) AS position, string_split(line, '|')[u.i] AS field
FROM market_feed, LATERAL (SELECT unnest(range(1, len(string_split(line, '|')) + 1)) AS i) u
