WITH b AS (SELECT id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start FROM sensor_readings)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, id, count(*) AS readings FROM b GROUP BY ALL
