-- Error of every forecast step by lead time, against the latest current reading at most three hours before it.
WITH forecasts AS (
  SELECT CAST(decode(value) AS VARCHAR) AS v, min("timestamp") AS issued FROM feed_messages GROUP BY value
), opened AS (
  SELECT issued, CAST(v AS JSON) AS j FROM (SELECT * FROM forecasts WHERE json_valid(v))
), step_rows AS (
  SELECT issued, json_extract_string(j, '$.city.name') AS raw_city, unnest(json_extract(j, '$.list[*]')) AS s
  FROM opened WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.type') = 'weather_forecast'
), step_texts AS (
  SELECT issued, trim(json_extract_string(s, '$.dt')) AS raw_ts,
         TRY_CAST(json_extract_string(s, '$.main.temp') AS DOUBLE) AS kelvin,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(raw_city, '(\p{L}+|\P{L}+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''),
           '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS city
  FROM step_rows WHERE raw_city IS NOT NULL
), steps AS (
  SELECT row_number() OVER () AS id, city, issued, round_even((kelvin - 273.15) * 100, 0) / 100 AS temperature,
         make_timestamp(CAST(TRY_CAST(raw_ts AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) AS step_time
  FROM step_texts
  WHERE kelvin IS NOT NULL AND NOT isnan(kelvin) AND abs(TRY_CAST(raw_ts AS DECIMAL(38, 6))) <= 9223372036
), readings AS (
  SELECT city, "timestamp", temperature AS actual FROM observations WHERE type = 'weather_current'
), matched AS (
  SELECT s.*, CASE WHEN r."timestamp" >= s.step_time - INTERVAL 3 HOUR THEN s.temperature - r.actual END AS error
  FROM (SELECT * FROM steps WHERE step_time > issued) s
  ASOF LEFT JOIN readings r ON s.city = r.city AND s.step_time >= r."timestamp"
)
SELECT CAST(ceil(epoch_us(step_time) / 10800e6 - epoch_us(issued) / 10800e6 - 1e-9) * 3 AS INTEGER) AS lead_h,
       count(*) AS n_steps, count(error) AS n_matched, avg(error) AS bias_c, avg(abs(error)) AS mae_c,
       sqrt(avg(error * error)) AS rmse_c
FROM matched GROUP BY 1
