-- Counts and mean temperature over all groupings of place, feed and day.
SELECT city, type, day, CAST(grouping(city, type, day) AS INTEGER) AS grouping_id, count(*) AS n,
       avg(temperature) AS avg_temp_c
FROM (SELECT *, CAST("timestamp" AS DATE) AS day FROM observations)
GROUP BY CUBE (city, type, day)
