-- Every topic record that lands a row, flattened to the nine raw columns (forecasts from step 0).
WITH m AS (
  SELECT topic, "partition", "offset", CAST(decode(value) AS VARCHAR) AS v FROM feed_messages
), p AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END AS j FROM m
), r AS (
  SELECT *, json_extract_string(j, '$.type') AS t,
         CASE json_extract_string(j, '$.type') WHEN 'weather_current' THEN '$' ELSE '$.list[0]' END AS root
  FROM p WHERE j IS NOT NULL
)
SELECT topic, "partition", "offset", t AS type,
       CASE WHEN t = 'weather_current' THEN json_extract_string(j, '$.name') ELSE json_extract_string(j, '$.city.name') END AS city,
       json_extract_string(j, root || '.weather[0].description') AS description,
       TRY_CAST(json_extract_string(j, root || '.main.temp') AS DOUBLE) AS temperature,
       TRY_CAST(json_extract_string(j, root || '.main.feels_like') AS DOUBLE) AS feels_like,
       TRY_CAST(round(TRY_CAST(json_extract_string(j, root || '.main.humidity') AS DOUBLE)) AS INTEGER) AS humidity,
       TRY_CAST(json_extract_string(j, root || '.wind.speed') AS DOUBLE) AS wind,
       TRY_CAST(round(TRY_CAST(json_extract_string(j, root || '.main.pressure') AS DOUBLE)) AS INTEGER) AS pressure,
       json_extract_string(j, root || '.dt') AS "timestamp"
FROM r
WHERE (t = 'weather_current' AND coalesce(json_array_length(j, '$.weather'), 0) > 0)
   OR (t = 'weather_forecast' AND coalesce(json_array_length(j, '$.list'), 0) > 0
       AND coalesce(json_array_length(j, '$.list[0].weather'), 0) > 0)
