-- Hourly count, mean temperature, mean humidity and maximum wind per place, current readings.
SELECT city, date_trunc('hour', "timestamp") AS hour, count(*) AS n, avg(temperature) AS avg_temp_c,
       avg(humidity) AS avg_humidity, max(wind) AS max_wind
FROM observations WHERE type = 'weather_current' GROUP BY 1, 2
