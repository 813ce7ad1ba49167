-- Daily counts and mean temperatures of current readings per place (the default parameterised query).
SELECT city, CAST("timestamp" AS DATE) AS day, count(*) AS n, avg(temperature) AS avg_temp_c
FROM observations WHERE type = 'weather_current' GROUP BY 1, 2
