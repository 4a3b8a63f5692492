SELECT seq, id, ts, status,
       lag(status) OVER w AS prev_status, lead(status) OVER w AS next_status, first_value(status) OVER w AS first_status
FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
