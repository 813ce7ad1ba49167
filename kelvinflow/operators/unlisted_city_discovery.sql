-- Stored place names equal to no location name, with counts and first and last times.
SELECT city, count(*) AS n, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM observations WHERE city NOT IN (SELECT city FROM locations) GROUP BY 1
