SELECT CAST(regexp_extract(file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS trd_date, file, line_no,
       trim(regexp_replace(line, '(\\[nr]?)+', ' ', 'g'), ' ') AS clean_line
FROM market_feed
