-- Landed topic records flattened, with normalised place names and parsed observation times;
-- used as the common table expression of the message reference statements.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp" AS append_time, CAST(decode(value) AS VARCHAR) AS v
  FROM feed_messages
), p AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END AS j FROM m
), r AS (
  SELECT *, json_extract_string(j, '$.type') AS t,
         CASE json_extract_string(j, '$.type') WHEN 'weather_current' THEN '$' ELSE '$.list[0]' END AS root
  FROM p WHERE j IS NOT NULL
), landed AS (
  SELECT topic, "partition", "offset", append_time, t AS type,
         CASE WHEN t = 'weather_current' THEN json_extract_string(j, '$.name')
              ELSE json_extract_string(j, '$.city.name') END AS raw_city,
         json_extract_string(j, root || '.weather[0].description') AS description,
         TRY_CAST(json_extract_string(j, root || '.main.temp') AS DOUBLE) AS temperature,
         trim(json_extract_string(j, root || '.dt')) AS raw_ts
  FROM r
  WHERE (t = 'weather_current' AND coalesce(json_array_length(j, '$.weather'), 0) > 0)
     OR (t = 'weather_forecast' AND coalesce(json_array_length(j, '$.list'), 0) > 0
         AND coalesce(json_array_length(j, '$.list[0].weather'), 0) > 0)
), flat AS (
  SELECT topic, "partition", "offset", append_time, type, description, temperature,
         CASE WHEN raw_city IS NULL THEN NULL ELSE regexp_replace(
           array_to_string(list_transform(regexp_extract_all(raw_city, '(\p{L}+|\P{L}+)'),
             lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''),
           '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END AS city,
         CASE
           WHEN regexp_full_match(raw_ts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN
             CASE WHEN abs(TRY_CAST(raw_ts AS DECIMAL(38, 6))) <= 9223372036
                  THEN make_timestamp(CAST(TRY_CAST(raw_ts AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) END
           WHEN regexp_full_match(raw_ts,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
             timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(raw_ts, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                           THEN raw_ts ELSE raw_ts || '+00:00' END AS TIMESTAMPTZ))
         END AS "timestamp"
  FROM landed
)
