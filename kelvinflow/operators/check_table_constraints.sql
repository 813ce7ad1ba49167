-- Every legacy row with the first curated-table constraint it fails, or null.
WITH listed AS (SELECT DISTINCT city FROM locations WHERE listed)
SELECT o.*,
       CASE WHEN o.city IS NULL THEN 'null_city'
            WHEN o.type IS NULL THEN 'null_type'
            WHEN o."timestamp" IS NULL THEN 'null_timestamp'
            WHEN l.city IS NOT NULL AND o.type NOT IN ('weather_current', 'weather_forecast')
              THEN 'type_not_allowed' END AS reject_reason
FROM legacy_observations o LEFT JOIN listed l ON o.city = l.city
