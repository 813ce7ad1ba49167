-- Count and mean of each place's current readings over the 24 hours up to and including each reading.
SELECT a.city, a."timestamp", a.temperature, count(*) AS n_window, avg(b.temperature) AS avg_24h
FROM observations a JOIN observations b
  ON a.city = b.city AND b."timestamp" > a."timestamp" - INTERVAL 24 HOUR AND b."timestamp" <= a."timestamp"
WHERE a.type = 'weather_current' AND b.type = 'weather_current'
GROUP BY 1, 2, 3
