-- Consecutive current readings of a place more than 30 minutes apart.
SELECT city, gap_start, gap_end, gap_minutes FROM (
  SELECT city, lag("timestamp") OVER (PARTITION BY city ORDER BY "timestamp") AS gap_start, "timestamp" AS gap_end,
         (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY city ORDER BY "timestamp"))) / 60000000.0
           AS gap_minutes
  FROM observations WHERE type = 'weather_current')
WHERE gap_minutes > 30
