SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS stamp, sum(current_temp) AS total_temp, count(*) AS readings
FROM sensor_readings GROUP BY 1
