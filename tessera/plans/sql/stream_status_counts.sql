SELECT upper(trim(status)) AS status, count(*) AS readings FROM sensor_readings GROUP BY 1
