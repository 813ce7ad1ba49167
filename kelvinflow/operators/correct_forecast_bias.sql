-- Every forecast step less the mean error of the place's steps in the 30 days up to the forecast's issue.
WITH deliveries AS (
  SELECT CAST(decode(value) AS VARCHAR) AS v, "timestamp" AS issued_at, topic, "partition", "offset" FROM feed_messages
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", topic, "partition", "offset") = 1
), opened AS (
  SELECT * EXCLUDE (v), CAST(v AS JSON) AS j FROM (SELECT * FROM deliveries WHERE json_valid(v))
), step_rows AS (
  SELECT * EXCLUDE (j), json_extract_string(j, '$.city.name') AS raw_city, unnest(json_extract(j, '$.list[*]')) AS s,
         unnest(range(len(json_extract(j, '$.list[*]')))) AS step
  FROM opened WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.type') = 'weather_forecast'
), step_texts AS (
  SELECT * EXCLUDE (s, raw_city), trim(json_extract_string(s, '$.dt')) AS raw_ts,
         TRY_CAST(json_extract_string(s, '$.main.temp') AS DOUBLE) AS kelvin,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(raw_city, '(\p{L}+|\P{L}+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''),
           '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS city
  FROM step_rows WHERE raw_city IS NOT NULL
), steps AS (
  SELECT topic, "partition", "offset", CAST(step AS INTEGER) AS step, city, issued_at,
         make_timestamp(CAST(TRY_CAST(raw_ts AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) AS forecast_time,
         round_even((kelvin - 273.15) * 100, 0) / 100 AS temperature_c
  FROM step_texts
  WHERE kelvin IS NOT NULL AND NOT isnan(kelvin) AND abs(TRY_CAST(raw_ts AS DECIMAL(38, 6))) <= 9223372036
), later AS (
  SELECT * FROM steps WHERE forecast_time > issued_at
), readings AS (
  SELECT city, "timestamp", temperature AS actual FROM observations WHERE type = 'weather_current'
), errors AS (
  SELECT s.city, s.forecast_time, s.temperature_c - r.actual AS error
  FROM later s ASOF JOIN readings r ON s.city = r.city AND s.forecast_time >= r."timestamp"
  WHERE r."timestamp" >= s.forecast_time - INTERVAL 3 HOUR
), known AS (
  SELECT i.city, i.issued_at, count(*) AS n, avg(error) AS bias
  FROM (SELECT DISTINCT city, issued_at FROM later) i JOIN errors e ON e.city = i.city
    AND e.forecast_time <= i.issued_at AND e.forecast_time > i.issued_at - INTERVAL 30 DAY
  GROUP BY ALL
)
SELECT l.*, coalesce(n, 0) AS n_known, bias AS bias_c, temperature_c - coalesce(bias, 0) AS corrected_c
FROM later l LEFT JOIN known k ON k.city = l.city AND k.issued_at = l.issued_at
