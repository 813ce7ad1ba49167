-- Readings at least 5 K below the highest temperature of their place in the last three hours; first deliveries count.
WITH readings AS (
  SELECT city, "timestamp", temperature
  FROM flat WHERE type = 'weather_current' AND city IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, "timestamp" ORDER BY append_time, "partition", "offset") = 1
), peaks AS (
  SELECT *, max(row(temperature, "timestamp")) OVER (
    PARTITION BY city ORDER BY "timestamp" RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND CURRENT ROW) AS peak
  FROM readings
)
SELECT city, "timestamp", temperature AS temperature_k, peak[2] AS peak_time, peak[1] AS peak_k,
       round(peak[1] - temperature, 2) AS drop_k
FROM peaks WHERE round(peak[1] - temperature, 2) >= 5
