-- Current temperatures per place on an hourly grid, interpolated linearly between neighbouring readings.
WITH cur AS (
  SELECT city, "timestamp" AS t, temperature FROM observations WHERE type = 'weather_current'
), span AS (
  SELECT city, min(t) AS t0, max(t) AS t1 FROM cur GROUP BY city
), grid AS (
  SELECT city, unnest(generate_series(
           CASE WHEN date_trunc('hour', t0) = t0 THEN t0 ELSE date_trunc('hour', t0) + INTERVAL 1 HOUR END,
           t1, INTERVAL 1 HOUR)) AS hour
  FROM span
), prev AS (
  SELECT g.city, g.hour, c.t AS pt, c.temperature AS ptemp
  FROM grid g ASOF JOIN cur c ON g.city = c.city AND g.hour >= c.t
), nxt AS (
  SELECT g.city, g.hour, c.t AS nt, c.temperature AS ntemp
  FROM grid g ASOF JOIN cur c ON g.city = c.city AND g.hour <= c.t
)
SELECT p.city, p.hour,
       CASE WHEN p.pt = p.hour THEN p.ptemp
            ELSE p.ptemp + (n.ntemp - p.ptemp) * (epoch_us(p.hour) - epoch_us(p.pt)) / (epoch_us(n.nt) - epoch_us(p.pt)) END
         AS temperature,
       p.pt <> p.hour AS interpolated
FROM prev p JOIN nxt n ON p.city = n.city AND p.hour = n.hour
