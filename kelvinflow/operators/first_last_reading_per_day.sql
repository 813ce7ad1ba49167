-- Each place's first and last current reading of every day.
SELECT city, CAST("timestamp" AS DATE) AS day, min("timestamp") AS first_time,
       arg_min(temperature, "timestamp") AS first_temp, max("timestamp") AS last_time,
       arg_max(temperature, "timestamp") AS last_temp
FROM observations WHERE type = 'weather_current' GROUP BY 1, 2
