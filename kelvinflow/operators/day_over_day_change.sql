-- Daily mean temperature per place and its change from the previous day with readings.
SELECT city, day, avg_temp_c, lag(day) OVER w AS prev_day, lag(avg_temp_c) OVER w AS prev_avg_c,
       avg_temp_c - lag(avg_temp_c) OVER w AS change_c
FROM (SELECT city, CAST("timestamp" AS DATE) AS day, avg(temperature) AS avg_temp_c
      FROM observations WHERE type = 'weather_current' GROUP BY 1, 2)
WINDOW w AS (PARTITION BY city ORDER BY day)
