-- Observation keys in the legacy table, the new load, or both.
SELECT coalesce(l.city, c.city) AS city, coalesce(l.type, c.type) AS type,
       coalesce(l."timestamp", c."timestamp") AS "timestamp",
       CASE WHEN l.city IS NOT NULL AND c.city IS NOT NULL THEN 'both'
            WHEN l.city IS NOT NULL THEN 'legacy_only' ELSE 'curated_only' END AS status
FROM (SELECT DISTINCT city, type, "timestamp" FROM legacy_observations
      WHERE city IS NOT NULL AND type IS NOT NULL AND "timestamp" IS NOT NULL) l
FULL OUTER JOIN (SELECT DISTINCT city, type, "timestamp" FROM observations) c
  ON l.city = c.city AND l.type = c.type AND l."timestamp" = c."timestamp"
