-- Time-less legacy rows inserted twice: with the time omitted (load time 2026-04-01) and given as null.
SELECT type, city, description, temperature, feels_like, humidity, wind, pressure,
       TIMESTAMP '2026-04-01 00:00:00' AS "timestamp", 'omitted' AS source
FROM legacy_observations WHERE "timestamp" IS NULL
UNION ALL
SELECT type, city, description, temperature, feels_like, humidity, wind, pressure,
       CAST(NULL AS TIMESTAMP) AS "timestamp", 'given' AS source
FROM legacy_observations WHERE "timestamp" IS NULL
