-- Runs of consecutive same-description current readings per place, broken by gaps over an hour.
WITH r AS (
  SELECT city, "timestamp", description,
         lag(description) OVER w AS prev_d, lag("timestamp") OVER w AS prev_t
  FROM observations WHERE type = 'weather_current' AND description IS NOT NULL
  WINDOW w AS (PARTITION BY city ORDER BY "timestamp")
), b AS (
  SELECT *, CASE WHEN prev_t IS NOT NULL AND description = prev_d AND "timestamp" - prev_t <= INTERVAL 1 HOUR
                 THEN 0 ELSE 1 END AS brk
  FROM r
), n AS (
  SELECT *, sum(brk) OVER (PARTITION BY city ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS run FROM b
)
SELECT city, arg_min(description, "timestamp") AS description, min("timestamp") AS run_start,
       max("timestamp") AS run_end, count(*) AS n
FROM n GROUP BY city, run
