-- Every current reading against the median of the nearest readings of places at most 300 km away.
WITH named AS (
  SELECT regexp_replace(array_to_string(list_transform(regexp_extract_all(city, '(\p{L}+|\P{L}+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''),
           '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS city, location_id, radians(latitude) AS lat, radians(longitude) AS lon
  FROM locations WHERE city IS NOT NULL
), places AS (
  SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY city ORDER BY location_id, lat, lon) = 1
), pairs AS (
  SELECT a.city, b.city AS neighbour FROM places a JOIN places b ON a.city <> b.city
  WHERE 2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) <= 300
), readings AS (
  SELECT city, "timestamp", temperature FROM observations WHERE type = 'weather_current'
), given AS (
  SELECT r.city, r."timestamp", p.neighbour, arg_min(n.temperature, (abs(epoch_us(n."timestamp") - epoch_us(r."timestamp")),
         epoch_us(n."timestamp"))) AS t
  FROM readings r JOIN pairs p ON p.city = r.city JOIN readings n ON n.city = p.neighbour
    AND n."timestamp" BETWEEN r."timestamp" - INTERVAL 1 HOUR AND r."timestamp" + INTERVAL 1 HOUR
  GROUP BY ALL
), expected AS (
  SELECT city, "timestamp", count(*) AS n, median(t) AS middle FROM given GROUP BY ALL
)
SELECT r.city, r."timestamp", r.temperature, CAST(coalesce(n, 0) AS INTEGER) AS n_neighbours, middle AS expected_c,
       round(r.temperature - middle, 3) AS diff_c,
       coalesce(n >= 3 AND abs(round(r.temperature - middle, 3)) > 10, false) AS suspect
FROM readings r LEFT JOIN expected e ON e.city = r.city AND e."timestamp" = r."timestamp"
