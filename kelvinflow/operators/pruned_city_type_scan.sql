-- Current readings of the listed place with the lowest location id.
SELECT type, city, description, temperature, feels_like, humidity, wind, pressure, "timestamp" FROM observations
WHERE type = 'weather_current'
  AND city = (SELECT city FROM locations WHERE listed ORDER BY location_id LIMIT 1)
