-- Places ranked per day by their temperature spread (dense rank, widest first).
SELECT day, city, n, range_c, CAST(dense_rank() OVER (PARTITION BY day ORDER BY range_c DESC) AS INTEGER) AS rank
FROM (SELECT CAST("timestamp" AS DATE) AS day, city, count(*) AS n, round(max(temperature) - min(temperature), 2) AS range_c
      FROM observations WHERE type = 'weather_current' GROUP BY 1, 2 HAVING count(*) >= 2)
