-- Runs of at least three consecutive days whose highest current temperature stayed below -5 C.
WITH daily AS (
  SELECT city, CAST("timestamp" AS DATE) AS day, max(temperature) AS day_max
  FROM observations WHERE type = 'weather_current' GROUP BY 1, 2
), cold AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY city ORDER BY day) AS INTEGER) AS grp
  FROM daily WHERE day_max < -5.0
)
SELECT city, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days,
       min(day_max) AS coldest_max_c
FROM cold GROUP BY city, grp HAVING count(*) >= 3
