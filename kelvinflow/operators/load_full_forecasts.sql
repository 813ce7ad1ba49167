-- For every place and time, the last step of the forecast issued last; a forecast is issued at its first delivery.
WITH forecasts AS (
  SELECT value, min(row("timestamp", topic, "partition", "offset")) AS issue FROM feed_messages GROUP BY value
), opened AS (
  SELECT issue, CAST(v AS JSON) AS j
  FROM (SELECT issue, CAST(decode(value) AS VARCHAR) AS v FROM forecasts) WHERE json_valid(v)
), steps AS (
  SELECT issue, json_extract_string(j, '$.city.name') AS raw_city, json_extract(j, '$.list[*]') AS list,
         unnest(range(len(json_extract(j, '$.list[*]')))) AS place
  FROM opened WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.type') = 'weather_forecast'
), texts AS (
  SELECT issue, place, list[place + 1] AS s, trim(json_extract_string(list[place + 1], '$.dt')) AS raw_ts,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(raw_city, '(\p{L}+|\P{L}+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''),
           '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS city
  FROM steps WHERE raw_city IS NOT NULL
), fields AS (
  SELECT issue, place, city, make_timestamp(CAST(TRY_CAST(raw_ts AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) AS forecast_time,
         json_extract_string(s, '$.weather[0].description') AS description,
         TRY_CAST(json_extract_string(s, '$.main.temp') AS DOUBLE) AS kelvin,
         TRY_CAST(json_extract_string(s, '$.main.feels_like') AS DOUBLE) AS feels_kelvin,
         CAST(round(TRY_CAST(json_extract_string(s, '$.main.humidity') AS DOUBLE)) AS INTEGER) AS humidity,
         TRY_CAST(json_extract_string(s, '$.wind.speed') AS DOUBLE) AS wind,
         CAST(round(TRY_CAST(json_extract_string(s, '$.main.pressure') AS DOUBLE)) AS INTEGER) AS pressure
  FROM texts WHERE abs(TRY_CAST(raw_ts AS DECIMAL(38, 6))) <= 9223372036
)
SELECT city, forecast_time, issue[1] AS issued_at, description, round_even((kelvin - 273.15) * 100, 0) / 100 AS temperature,
       round_even((feels_kelvin - 273.15) * 100, 0) / 100 AS feels_like, humidity, wind, pressure
FROM fields WHERE kelvin IS NOT NULL AND NOT isnan(kelvin)
QUALIFY row_number() OVER (PARTITION BY city, forecast_time ORDER BY issue DESC, place DESC) = 1
