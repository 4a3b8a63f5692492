WITH r AS (SELECT seq, id, current_temp, ts, epoch(ts) AS t FROM sensor_readings),
w AS (SELECT r.*, to_timestamp(s) AS window_start
      FROM r, LATERAL (SELECT unnest([floor(t / 1080) * 1080, floor(t / 1080) * 1080 - 1080]) AS s) x
      WHERE s <= t AND t < s + 1800)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, id,
       arg_min_null(ts, (ts, seq)) AS first_ts, arg_min_null(current_temp, (ts, seq)) AS first_temp
FROM w GROUP BY window_start, id
