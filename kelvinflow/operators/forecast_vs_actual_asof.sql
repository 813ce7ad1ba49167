-- Each forecast with the place's latest current reading at most three hours before it.
SELECT f.city, f."timestamp" AS forecast_time, f.temperature AS forecast_temp,
       max(c."timestamp") AS actual_time, arg_max(c.temperature, c."timestamp") AS actual_temp,
       f.temperature - arg_max(c.temperature, c."timestamp") AS error_c
FROM observations f LEFT JOIN observations c
  ON c.city = f.city AND c.type = 'weather_current'
 AND c."timestamp" BETWEEN f."timestamp" - INTERVAL 3 HOUR AND f."timestamp"
WHERE f.type = 'weather_forecast'
GROUP BY 1, 2, 3
