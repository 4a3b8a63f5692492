WITH r AS (SELECT current_temp, epoch(ts) AS t FROM sensor_readings WHERE current_temp > 100),
w AS (SELECT current_temp, to_timestamp(s) AS window_start
      FROM r, LATERAL (SELECT unnest(range(CAST(floor(t / 120) * 120 - 1080 AS BIGINT), CAST(floor(t / 120) * 120 + 1 AS BIGINT), 120)) AS s) x
      WHERE s <= t AND t < s + 1200)
SELECT window_start, window_start + INTERVAL 20 MINUTE AS window_end,
       list_slice(list_reverse_sort(list(current_temp)), 1, 5) AS top_temps
FROM w GROUP BY window_start
