-- Each place's three warmest and three coldest current readings, ties included.
SELECT city, kind, rank, "timestamp", temperature FROM (
  SELECT city, 'max' AS kind, CAST(rank() OVER (PARTITION BY city ORDER BY temperature DESC) AS INTEGER) AS rank,
         "timestamp", temperature FROM observations WHERE type = 'weather_current'
  UNION ALL
  SELECT city, 'min', CAST(rank() OVER (PARTITION BY city ORDER BY temperature ASC) AS INTEGER),
         "timestamp", temperature FROM observations WHERE type = 'weather_current')
WHERE rank <= 3
