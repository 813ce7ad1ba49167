-- Continuous 10th, 50th and 90th temperature percentiles per place and month.
SELECT city, CAST(date_trunc('month', "timestamp") AS DATE) AS month, count(*) AS n,
       quantile_cont(temperature, 0.1) AS p10, quantile_cont(temperature, 0.5) AS p50,
       quantile_cont(temperature, 0.9) AS p90
FROM observations WHERE type = 'weather_current' GROUP BY 1, 2
