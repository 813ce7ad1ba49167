-- Hourly windows per place over current readings, each (city, timestamp) counted once by its first delivery.
SELECT city, date_trunc('hour', "timestamp") AS window_start, count(*) AS n, avg(temperature) AS avg_temp_k,
       max(temperature) AS max_temp_k
FROM (SELECT *, row_number() OVER (PARTITION BY city, "timestamp" ORDER BY append_time, "partition", "offset") AS rn
      FROM flat WHERE type = 'weather_current' AND city IS NOT NULL AND "timestamp" IS NOT NULL
                  AND temperature IS NOT NULL)
WHERE rn = 1
GROUP BY 1, 2
