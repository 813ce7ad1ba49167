-- Z-score of each current reading against its place's monthly mean and sample deviation.
SELECT city, "timestamp", temperature, z, coalesce(abs(z) > 3, false) AS anomaly FROM (
  SELECT city, "timestamp", temperature,
         CASE WHEN count(*) OVER g >= 2 AND stddev_samp(temperature) OVER g > 0
              THEN (temperature - avg(temperature) OVER g) / stddev_samp(temperature) OVER g END AS z
  FROM observations WHERE type = 'weather_current'
  WINDOW g AS (PARTITION BY city, date_trunc('month', "timestamp")))
