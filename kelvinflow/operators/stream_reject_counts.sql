-- Messages per topic and landing outcome.
WITH m AS (
  SELECT topic, CAST(decode(value) AS VARCHAR) AS v FROM feed_messages
), p AS (
  SELECT topic, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END AS j FROM m
)
SELECT topic,
       CASE WHEN j IS NULL THEN 'not_json'
            WHEN coalesce(json_extract_string(j, '$.type'), '') NOT IN ('weather_current', 'weather_forecast') THEN 'unrouted'
            WHEN json_extract_string(j, '$.type') = 'weather_current' AND coalesce(json_array_length(j, '$.weather'), 0) = 0
              THEN 'malformed'
            WHEN json_extract_string(j, '$.type') = 'weather_forecast'
                 AND (coalesce(json_array_length(j, '$.list'), 0) = 0
                      OR coalesce(json_array_length(j, '$.list[0].weather'), 0) = 0) THEN 'malformed'
            ELSE 'landed' END AS reason,
       count(*) AS n
FROM p GROUP BY 1, 2
