-- Daily minimum, maximum and mean temperature per place and feed.
SELECT city, type, CAST("timestamp" AS DATE) AS day, count(*) AS n_obs,
       min(temperature) AS min_temp_c, max(temperature) AS max_temp_c, avg(temperature) AS avg_temp_c
FROM observations GROUP BY 1, 2, 3
