-- Per place: current readings, how many arrived over an hour after observation, and the delays.
SELECT city, count(*) AS n, count(*) FILTER (WHERE lag_s > 3600) AS n_late, max(lag_s) AS max_lag_s,
       avg(lag_s) AS avg_lag_s
FROM (SELECT city, (epoch_us(timezone('UTC', append_time)) - epoch_us("timestamp")) / 1000000.0 AS lag_s
      FROM flat WHERE type = 'weather_current' AND city IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY 1
