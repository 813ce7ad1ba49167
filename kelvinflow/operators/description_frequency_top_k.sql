-- Each place's three most frequent descriptions, ties included.
SELECT city, description, n, rank FROM (
  SELECT city, description, count(*) AS n,
         CAST(rank() OVER (PARTITION BY city ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM observations WHERE type = 'weather_current' AND description IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 3
