-- Monthly statistics per place with per-place subtotals and a grand total, current readings.
SELECT CASE WHEN grouping(city) = 1 THEN 'all' WHEN grouping(month) = 1 THEN 'city' ELSE 'city_month' END AS level,
       city, month, count(*) AS n, min(temperature) AS min_temp_c, max(temperature) AS max_temp_c,
       avg(temperature) AS avg_temp_c
FROM (SELECT *, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM observations
      WHERE type = 'weather_current')
GROUP BY ROLLUP (city, month)
