-- Observations stored when all readable landed files load as one round into an empty table
-- (Celsius, UTC); used as the common table expression of the per-query reference statements.
WITH parsed_all AS (
  SELECT file_path, line_no, type, description, extra, city AS raw_city, "timestamp" AS raw_ts,
         file_path LIKE '%.csv' AND NOT (contains(file_path, '/') AND split_part(file_path, '/', -2) = 'processed')
           AS in_place,
         CASE WHEN city IS NULL THEN NULL ELSE regexp_replace(
           array_to_string(list_transform(regexp_extract_all(city, '(\p{L}+|\P{L}+)'),
             lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''),
           '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END AS city,
         TRY_CAST(trim(temperature) AS DOUBLE) AS temperature,
         TRY_CAST(trim(feels_like) AS DOUBLE) AS feels_like,
         CASE WHEN NOT isnan(TRY_CAST(trim(humidity) AS DOUBLE))
              THEN TRY_CAST(round(TRY_CAST(trim(humidity) AS DOUBLE)) AS INTEGER) END AS humidity,
         TRY_CAST(trim(wind) AS DOUBLE) AS wind,
         CASE WHEN NOT isnan(TRY_CAST(trim(pressure) AS DOUBLE))
              THEN TRY_CAST(round(TRY_CAST(trim(pressure) AS DOUBLE)) AS INTEGER) END AS pressure,
         CASE
           WHEN regexp_full_match(trim("timestamp"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN
             CASE WHEN abs(TRY_CAST(trim("timestamp") AS DECIMAL(38, 6))) <= 9223372036
                  THEN make_timestamp(CAST(TRY_CAST(trim("timestamp") AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) END
           WHEN regexp_full_match(trim("timestamp"),
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
             timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(trim("timestamp"), '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                           THEN trim("timestamp") ELSE trim("timestamp") || '+00:00' END AS TIMESTAMPTZ))
         END AS "timestamp"
  FROM landed_rows
), parsed AS (
  SELECT * FROM parsed_all
  WHERE in_place AND file_path NOT IN (SELECT file_path FROM landed_rows WHERE extra IS NOT NULL AND file_path IS NOT NULL)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, type, "timestamp" ORDER BY file_path, line_no) AS rn,
         count(*) OVER (PARTITION BY city, type, "timestamp") AS key_rows
  FROM parsed
), cleaned AS (
  SELECT file_path, line_no, type, city, description,
         round_even((temperature - 273.15) * 100, 0) / 100 + 0.0 AS temperature,
         round_even((feels_like - 273.15) * 100, 0) / 100 + 0.0 AS feels_like,
         humidity, wind, pressure, "timestamp"
  FROM ranked
  WHERE rn = 1 AND "timestamp" IS NOT NULL AND city IS NOT NULL
    AND temperature IS NOT NULL AND NOT isnan(temperature)
), listed AS (
  SELECT DISTINCT city FROM locations WHERE listed
), observations AS (
  SELECT c.* EXCLUDE (file_path, line_no), l.city IS NOT NULL AS listed,
         CASE WHEN l.city IS NOT NULL THEN lower(c.city) ELSE 'other' END AS city_part
  FROM cleaned c LEFT JOIN listed l ON c.city = l.city
  WHERE c.type IS NOT NULL
    AND NOT (l.city IS NOT NULL AND c.type NOT IN ('weather_current', 'weather_forecast'))
)
