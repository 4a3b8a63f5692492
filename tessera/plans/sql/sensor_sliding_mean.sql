WITH r AS (SELECT DISTINCT ON (seq) seq, current_temp FROM sensor_readings),
m AS (SELECT seq AS start_seq, avg(current_temp) OVER (ORDER BY seq ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS mean_temp,
             count(*) OVER (ORDER BY seq ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS n FROM r)
SELECT start_seq, mean_temp FROM m WHERE n = 3
