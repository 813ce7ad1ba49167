-- Current readings per place in ten-point humidity buckets.
SELECT city, CAST(10 * floor(humidity / 10) AS INTEGER) AS bucket_low, count(*) AS n
FROM observations WHERE type = 'weather_current' AND humidity IS NOT NULL GROUP BY 1, 2
