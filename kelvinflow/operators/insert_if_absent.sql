-- Stored observations whose key is not among the complete keys of the legacy table.
SELECT type, city, description, temperature, feels_like, humidity, wind, pressure, "timestamp"
FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM legacy_observations l
                  WHERE l.city = o.city AND l.type = o.type AND l."timestamp" = o."timestamp")
